"""On-disk tokenised corpus: wavelet-matrix files in ``shards``, listed in the ``manifest`` table."""

import os
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, xxhash64

from tillroll.llm import files
from tillroll.llm.expressions import sanitize_text
from tillroll.llm.prefix_sums import with_prefix_sum
from tillroll.llm.scratch import scratch_tables
from tillroll.llm.tasks import Batches, map_batches, rebatch_by_text_size
from tillroll.llm.tokenizing import Encoder
from tillroll.llm.wavelet import TokenShard, encode_shard

SHARD_TEXT_BYTES = 24 << 20
_ID_TYPE = np.dtype("<u4")


def write_token_shards(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str,
    eos_id: int,
    shard_text_bytes: int = SHARD_TEXT_BYTES,
) -> "TokenCorpus":
    """Tokenise ``docs(doc_id, text)`` into a new ``folder`` in id order, appending ``eos_id`` to each document.

    ``tokenizer_file`` is a ``tokenizers`` definition file and only needs to exist on the driver.
    Each shard holds whole documents totalling about ``shard_text_bytes`` of text, and a task needs about ten
    times that much memory.

    A null or empty text is encoded as just ``eos_id``. Null ids sort first. Rows with duplicate ids are all
    written, ordered by text hash. Other columns are ignored, and an empty input produces a corpus with no
    shards.
    """
    spark = docs.sparkSession
    folder = files.qualify_path(spark, folder)
    definition = spark.sparkContext.broadcast(
        Path(tokenizer_file).read_text(encoding="utf-8")
    )

    def write_shards(batches: Batches) -> Iterator[list]:
        for shard_index, batch in enumerate(
            rebatch_by_text_size(batches, shard_text_bytes)
        ):
            ids = _get_encoder(definition).encode(batch["text"])
            lengths = ids.value_lengths().to_numpy().astype(np.int64)
            tokens = np.insert(ids.flatten().to_numpy(), np.cumsum(lengths), eos_id)
            writer = files.AtomicFileWriter(f"{folder}/shards")
            writer.append(
                encode_shard(batch["doc_id"].to_pylist(), lengths + 1, tokens)
            )
            name = writer.publish(
                ".wavelet",
                prefix=f"{TaskContext.get().partitionId():08d}-{shard_index:08d}-",
            )
            yield [[name], [len(batch)], [len(tokens)], [writer.size]]

    texts = docs.select("doc_id", sanitize_text().alias("text"))
    sorted_texts = texts.orderBy("doc_id", xxhash64("text"))
    with scratch_tables(spark) as scratch:
        shards = map_batches(
            sorted_texts,
            write_shards,
            "file string, n_docs long, n_tokens long, n_bytes long",
        )
        manifest = with_prefix_sum(
            scratch.store(shards), "n_tokens", "start", ["file"], scratch
        )
        manifest.write.parquet(f"{folder}/manifest")
    return TokenCorpus(spark, folder)


class TokenCorpus:
    """Reader for a tokenised corpus. Positions are zero-based token offsets into the whole corpus."""

    def __init__(self, spark: SparkSession, folder: str):
        self.folder = files.qualify_path(spark, folder)
        self.manifest = spark.read.parquet(f"{self.folder}/manifest")

    def documents(self) -> DataFrame:
        """Return ``(doc_id, start, n_tokens, token_ids)``, with token ids packed as little-endian uint32."""

        def read_documents(shard: TokenShard, shard_start: int) -> Iterator[list]:
            bounds = shard.doc_bounds
            arrays = [
                bounds * _ID_TYPE.itemsize,
                shard.tokens().astype(_ID_TYPE, copy=False),
            ]
            buffers = [None, *map(pa.py_buffer, arrays)]
            ids = pa.Array.from_buffers(pa.large_binary(), len(shard.doc_ids), buffers)
            yield [shard.doc_ids, shard_start + bounds[:-1], np.diff(bounds), ids]

        return self._ask(
            self.manifest,
            read_documents,
            "doc_id long, start long, n_tokens long, token_ids binary",
        )

    def window(self, start: int, stop: int) -> DataFrame:
        """Return ``(position, token_id)`` for the range ``[start, stop)``, opening only overlapping shards."""

        def read_window(shard: TokenShard, shard_start: int) -> Iterator[list]:
            positions = np.arange(
                max(start, shard_start), min(stop, shard_start + len(shard))
            )
            yield [positions, shard.access(positions - shard_start)]

        overlaps = (col("start") < stop) & (col("start") + col("n_tokens") > start)
        return self._ask(
            self.manifest.filter(overlaps), read_window, "position long, token_id long"
        )

    def counts(self, token_ids: Sequence[int]) -> DataFrame:
        """Return ``(token_id, occurrences)`` using rank queries, without decoding any documents."""
        unique_ids = sorted(set(token_ids))

        def count_tokens(shard: TokenShard, _: int) -> Iterator[list]:
            yield [unique_ids, [shard.count(token) for token in unique_ids]]

        shard_counts = self._ask(
            self.manifest, count_tokens, "token_id long, occurrences long"
        )
        return shard_counts.groupBy("token_id").agg(
            F.sum("occurrences").alias("occurrences")
        )

    def occurrences(self, token_id: int) -> DataFrame:
        """Return ``(doc_id, offset, position)`` for every occurrence of a token, using select queries.

        Offsets are relative to the start of the document.
        """

        def find_occurrences(shard: TokenShard, shard_start: int) -> Iterator[list]:
            positions = shard.occurrences(token_id)
            doc_indices = shard.doc_bounds.searchsorted(positions, "right") - 1
            yield [
                shard.doc_ids.take(doc_indices),
                positions - shard.doc_bounds[doc_indices],
                shard_start + positions,
            ]

        return self._ask(
            self.manifest, find_occurrences, "doc_id long, offset long, position long"
        )

    def _ask(
        self,
        shards: DataFrame,
        query_fn: Callable[[TokenShard, int], Iterable[list]],
        schema: str,
    ) -> DataFrame:
        folder = self.folder

        def query_shards(batches: Batches) -> Iterator[list]:
            for entry in (row for batch in batches for row in batch.to_pylist()):
                with files.open_file(f"{folder}/shards/{entry['file']}") as source:
                    yield from query_fn(TokenShard(source), entry["start"])

        # Repartition explicitly: Spark would size tasks by the small manifest, not by the shards it lists.
        num_tasks = int(shards.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        return map_batches(
            shards.select("file", "start").repartitionByRange(num_tasks, "start"),
            query_shards,
            schema,
        )


@lru_cache(maxsize=1)
def _get_encoder(definition: Broadcast) -> Encoder:
    """Return an encoder cached per worker process and job, single-threaded as Spark already uses every core."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return Encoder(definition.value)
