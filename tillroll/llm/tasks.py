"""Helpers for running NumPy and plain Python in Spark tasks, processing partitions in bounded-size batches."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillroll.session import ship_library

Batches = Iterable[pa.RecordBatch]

_ROWS_PER_BATCH = 2048
_BYTES_PER_BATCH = 4 << 20


def map_batches(
    df: DataFrame, func: Callable[[Batches], Iterable[Sequence]], schema: str
) -> DataFrame:
    """Apply ``func`` to each partition's Arrow batches. It must yield sequences of columns in ``schema`` order."""
    ship_library(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            if len(columns[0]):
                yield pa.record_batch(list(columns), schema=arrow_schema)

    return df.mapInArrow(process_partition, schema)


def map_rows(
    df: DataFrame, func: Callable[[Iterator[tuple]], Iterable[tuple]], schema: str
) -> DataFrame:
    """Apply ``func`` to each partition's rows. Input and output rows are tuples."""

    def process_partition(batches: Batches) -> Iterator[list]:
        rows = (
            row
            for batch in batches
            for row in zip(*batch.to_pydict().values(), strict=True)
        )
        buffer, buffer_size = [], 0
        for row in func(rows):
            buffer.append(row)
            buffer_size += sum(
                len(value) for value in row if isinstance(value, str | bytes)
            )
            if len(buffer) == _ROWS_PER_BATCH or buffer_size >= _BYTES_PER_BATCH:
                yield list(zip(*buffer, strict=True))
                buffer, buffer_size = [], 0
        if buffer:
            yield list(zip(*buffer, strict=True))

    return map_batches(df, process_partition, schema)


def rebatch_by_text_size(
    batches: Batches, target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Regroup rows into batches with about ``target_bytes`` bytes of ``text`` each, preserving row order."""
    buffer, remaining_bytes = [], target_bytes
    for batch in batches:
        end_offsets = np.cumsum(
            pc.binary_length(batch["text"]).to_numpy() + 1, dtype=np.int64
        )
        start, consumed_bytes = 0, 0
        while start < len(batch):
            stop = min(
                int(np.searchsorted(end_offsets, consumed_bytes + remaining_bytes)) + 1,
                len(batch),
            )
            buffer.append(batch[start:stop])
            remaining_bytes -= end_offsets[stop - 1] - consumed_bytes
            start = stop
            consumed_bytes = end_offsets[stop - 1]
            if remaining_bytes <= 0:
                yield pa.concat_batches(buffer)
                buffer, remaining_bytes = [], target_bytes
    if buffer:
        yield pa.concat_batches(buffer)
