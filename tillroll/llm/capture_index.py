"""A two-level index that maps URLs to the locations of their captures in WARC files.

Captures are sorted by a reversed-host key, so a site and its subdomains are adjacent. Each key range forms
one partition: a file of gzip blocks of ``key {json}`` lines, plus a sparse block index with each block's
first and last key. The ``parts`` table has one row per partition.

A lookup binary-searches the partitions, the block index and then the block, and reads only that block.
"""

import gzip
import json
from bisect import bisect_left, bisect_right
from collections.abc import Iterator, Sequence
from itertools import groupby, islice
from operator import itemgetter

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    from_json,
    inline,
    lit,
    make_valid_utf8,
    regexp_extract,
    regexp_replace,
    reverse,
    sort_array,
    split,
    struct,
    to_json,
    when,
)

from tillroll.llm import files
from tillroll.llm.expressions import let, lower_ascii
from tillroll.llm.tasks import map_rows

BLOCK_LINES = 256
CAPTURE_SCHEMA = "page_id long, file string, offset long, length long"
# Sorts after every character that a key can contain.
MAX_KEY_CHAR = "\U0010ffff"

_URL_PATTERN = r"^(?:[a-zA-Z][a-zA-Z0-9+.-]*://)?(?:[^/?#@]*@)?([^/?#:]*)(:[^/?#]*)?([^?#]*)\??([^#]*)"
_BLANK_CHARS_PATTERN = r"[\x00-\x20\x7F\x{10FFFF}]|%(?:[01][0-9A-F]|7F)"


def url_key(url: Column) -> Column:
    """Canonicalise a URL into a SURT-style sort key.

    ``https://WWW.Example.org:443/a?y=2&x=1#top`` becomes ``org,example)/a?x=1&y=2``, and null becomes ``)/``.
    """

    def build_key(cleaned_url: Column) -> Column:
        host, port, path, query = (
            regexp_extract(cleaned_url, _URL_PATTERN, group) for group in (1, 2, 3, 4)
        )
        return concat(
            host_key(host),
            lit(")"),
            when(port.isin(":80", ":443"), "").otherwise(port),
            when(path == "", "/").otherwise(path),
            when(query == "", "").otherwise("?"),
            array_join(sort_array(split(query, "&")), "&"),
        )

    return let(
        regexp_replace(
            make_valid_utf8(coalesce(url, lit(""))), _BLANK_CHARS_PATTERN, "%20"
        ),
        build_key,
    )


def host_key(host: Column) -> Column:
    return array_join(
        reverse(split(regexp_replace(lower_ascii(host), r"^www\.", ""), r"\.")), ","
    )


def write_index(
    captures_df: DataFrame, index_dir: str, block_lines: int = BLOCK_LINES
) -> None:
    """Write an index of ``captures_df(url, page_id, file, offset, length)`` to the new directory ``index_dir``."""

    def write_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        block_writer, block_index = None, []
        while lines := list(islice(rows, block_lines)):
            block_writer = block_writer or files.AtomicFileWriter(index_dir)
            block = gzip.compress(
                "".join(f"{key} {capture}\n" for key, capture in lines).encode(),
                mtime=0,
            )
            block_index.append(
                [lines[0][0], lines[-1][0], block_writer.append(block), len(block)]
            )
        if block_writer:
            index_writer = files.AtomicFileWriter(index_dir)
            index_writer.append(json.dumps(block_index).encode())
            yield block_index[0][0], block_index[-1][1], index_writer.publish(
                ".json"
            ), block_writer.publish(".cdxj.gz")

    keyed_df = captures_df.select(
        url_key(col("url")).alias("key"), "page_id", "file", "offset", "length"
    )
    # Sort by the capture columns too, so a frequently captured URL can span partitions instead of causing skew.
    lines_df = keyed_df.orderBy(*keyed_df.columns).select(
        "key", to_json(struct(*keyed_df.columns[1:]))
    )
    partitions_df = map_rows(
        lines_df,
        write_partition,
        "first_key string, last_key string, directory string, blocks string",
    )
    partitions_df.write.parquet(f"{index_dir}/parts")


def search_index(key_ranges_df: DataFrame, index_dir: str) -> DataFrame:
    """Return ``(key, page_id, file, offset, length)`` for captures in any of ``key_ranges_df(low, high)``."""
    spark = key_ranges_df.sparkSession
    # Small enough to collect: one row per partition of the sort that wrote the index.
    partitions = sorted(map(tuple, spark.read.parquet(f"{index_dir}/parts").collect()))

    def route_to_partitions(rows: Iterator[tuple]) -> Iterator[tuple]:
        for low, high in rows:
            yield from (
                (*partition[2:], low, high)
                for partition in _find_overlapping_entries(partitions, low, high)
            )

    def read_matching_lines(rows: Iterator[tuple]) -> Iterator[tuple]:
        for (index_file, blocks_file), lookups in groupby(rows, itemgetter(0, 1)):
            yield from _search_partition(
                f"{index_dir}/{index_file}",
                f"{index_dir}/{blocks_file}",
                (row[2:] for row in lookups),
            )

    ranges_df = key_ranges_df.select("low", "high")
    routed_df = map_rows(
        ranges_df,
        route_to_partitions,
        "listing string, blocks string, low string, high string",
    )
    # Set the partition count explicitly: Spark would size tasks by the small keys, not by the blocks they read.
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    partitioned_df = (
        routed_df.distinct()
        .repartition(num_partitions, "blocks")
        .sortWithinPartitions("blocks", "low")
    )
    lines_df = map_rows(
        partitioned_df, read_matching_lines, "key string, capture string"
    )
    return lines_df.select("key", inline(array(from_json("capture", CAPTURE_SCHEMA))))


def _search_partition(
    index_path: str, blocks_path: str, sorted_ranges: Iterator[tuple]
) -> Iterator[tuple]:
    """Yield the partition's lines within any of the ranges, which must be in ascending order.

    Each block is read at most once, and each line is yielded at most once.
    """
    with files.open_file(index_path) as reader:
        block_index = json.loads(reader.read())
    with files.open_file(blocks_path) as reader:
        current_offset, lines, cursor = -1, [], 0
        for low, high in sorted_ranges:
            for _, _, offset, length in _find_overlapping_entries(
                block_index, low, high
            ):
                if offset > current_offset:
                    text = gzip.decompress(reader.read_at(length, offset)).decode()
                    lines = [line.split(" ", 1) for line in text.split("\n")[:-1]]
                    current_offset, cursor = offset, 0
                if offset == current_offset:
                    start = bisect_left(lines, low, cursor, key=itemgetter(0))
                    cursor = bisect_right(lines, high, start, key=itemgetter(0))
                    yield from map(tuple, lines[start:cursor])


def _find_overlapping_entries(
    entries: Sequence[Sequence], low: str, high: str
) -> Sequence[Sequence]:
    """Return the sorted ``(first_key, last_key, ...)`` entries that overlap the key range ``[low, high]``."""
    start = bisect_left(entries, low, key=itemgetter(1))
    return entries[start : bisect_right(entries, high, key=itemgetter(0))]
