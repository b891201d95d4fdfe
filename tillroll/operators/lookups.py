"""Lookups of a small set of IDs in a large table, without a full scan or shuffle."""

from functools import reduce
from math import ceil
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    least,
    length,
    lit,
    pmod,
    regexp_extract,
    shiftright,
    xxhash64,
)

from tillroll.session import checkpoint_to_shared_dir

MAX_ID_RANGES = 32
# IDs with the same length and leading digits form one range, which bounds the number of ranges collected.
_LEADING_DIGITS_PATTERN = r"^[0-9]{0,3}"

# A block of four 64-bit words has a false positive rate of about 3% with 32 IDs, and over 50% with 128.
IDS_PER_BLOCK, MAX_IDS_PER_BLOCK = 32, 128
# Caps the broadcast Bloom filter's bit array at 32 MB.
MAX_BLOCKS = 1 << 20
_BLOCK = "_block"
_WORDS = ("_word_0", "_word_1", "_word_2", "_word_3")


def filter_by_id_ranges(df: DataFrame, column: str, ids: DataFrame) -> DataFrame:
    """Filter ``df`` to ranges of ``column`` that cover ``ids``. Rows with nearby IDs may also be returned.

    ``ids`` must have a single string column, which is converted to a few ranges in the data type of ``column``.
    Unlike a join, range predicates are pushed down to Parquet, which skips non-matching row groups. Tables are
    stored in ingestion order, so nearly all row groups are skipped for recent IDs.
    """
    id_string = col(ids.columns[0])
    typed_id = id_string.try_cast(df.schema[column].dataType)
    prefix_groups = ids.groupBy(
        least(length(id_string), lit(20)),
        regexp_extract(id_string, _LEADING_DIGITS_PATTERN, 0),
    )
    ranges = sorted(
        tuple(row)[2:]
        for row in prefix_groups.agg(F.min(typed_id), F.max(typed_id))
        .dropna()
        .collect()
    )
    chunk_size = ceil(len(ranges) / MAX_ID_RANGES) or 1
    chunks = [
        ranges[start : start + chunk_size]
        for start in range(0, len(ranges), chunk_size)
    ]
    merged_ranges = [
        (chunk[0][0], max(upper for _, upper in chunk)) for chunk in chunks
    ]
    return df.filter(
        reduce(
            or_, [col(column).between(*bounds) for bounds in merged_ranges], lit(False)
        )
    )


class IdBloomFilter:
    """Blocked Bloom filter that splits a table, without a shuffle, into possible matches for ``ids`` and the rest.

    ``ids`` must have a single column, whose values are compared as strings. There are no false negatives, even
    for null, and the false positives are the same in every table. If the number of IDs exceeds the filter's
    capacity, every row matches.
    """

    def __init__(self, ids: DataFrame):
        (id_col,), id_count = ids.columns, ids.count()
        self._block_count = min(MAX_BLOCKS, id_count // IDS_PER_BLOCK + 1)
        self._blocks = None
        if id_count <= MAX_BLOCKS * MAX_IDS_PER_BLOCK:
            block_index, masks = self._place(id_col)
            word_aggs = [bit_or(mask).alias(word) for word, mask in masks.items()]
            self._blocks = checkpoint_to_shared_dir(
                ids.groupBy(block_index.alias(_BLOCK)).agg(*word_aggs)
            )

    def passing(self, df: DataFrame, column: str) -> DataFrame:
        return self._part(df, column, passes=True)

    def others(self, df: DataFrame, column: str) -> DataFrame:
        return self._part(df, column, passes=False)

    def _part(self, df: DataFrame, column: str, passes: bool) -> DataFrame:
        if self._blocks is None:
            return df.filter(lit(passes))
        block_index, masks = self._place(column)
        might_contain = reduce(
            and_,
            [
                col(word).bitwiseAND(mask).eqNullSafe(mask)
                for word, mask in masks.items()
            ],
        )
        joined_df = df.join(broadcast(self._blocks), block_index == col(_BLOCK), "left")
        return joined_df.filter(might_contain == passes).select(*df.columns)

    def _place(self, column: str) -> tuple[Column, dict[str, Column]]:
        """Hash an ID to its block index and a single-bit mask for each word in that block."""
        id_hash = xxhash64(col(column).cast("string"))

        def bit_mask(word_index: int) -> Column:
            offset = shiftright(id_hash, 6 * word_index).bitwiseAND(63).cast("int")
            return call_function("shiftleft", lit(1).cast("long"), offset)

        block_index = pmod(shiftright(id_hash, 6 * len(_WORDS)), self._block_count)
        return block_index, {
            word: bit_mask(word_index) for word_index, word in enumerate(_WORDS)
        }
