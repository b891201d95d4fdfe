"""On-disk web archive: WARC files in ``records``, with a capture index in ``index`` for lookups by URL."""

from collections.abc import Iterator
from itertools import chain

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    length,
    lit,
    make_valid_utf8,
    sha1,
    struct,
    when,
)

from tillroll.llm import files
from tillroll.llm.capture_index import (
    BLOCK_LINES,
    MAX_KEY_CHAR,
    host_key,
    search_index,
    url_key,
    write_index,
)
from tillroll.llm.scratch import scratch_tables
from tillroll.llm.tasks import map_rows
from tillroll.llm.warc_records import (
    RESPONSE,
    REVISIT,
    Record,
    decode_record,
    encode_record,
    iter_gzip_members,
)
from tillroll.operators.frames import null_safe_join
from tillroll.session import checkpoint_to_shared_dir, create_literal_df
from tillroll.sources.files import HadoopFolder

MIN_REVISIT_BYTES = 1000
TARGET_FILE_BYTES = 1 << 30
UNKNOWN_DATE = "1970-01-01T00:00:00Z"

_SUFFIX = ".warc.gz"
_CAPTURES_SCHEMA = "file string, url string, page_id long, offset long, length long"
_RECORDS_SCHEMA = """page_id long, url string, record_type string, payload_bytes long, payload_digest string,
    refers_to long, refers_to_url string, payload binary"""


def write_archive(
    pages: DataFrame,
    folder: str,
    crawl: str = "crawl",
    date: str = UNKNOWN_DATE,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    file_bytes: int = TARGET_FILE_BYTES,
    block_lines: int = BLOCK_LINES,
) -> "WebArchive":
    """Write ``pages(page_id, url, html)`` to an archive in a new ``folder``, one record per row.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest id is
    stored as a response and the others as revisits of it. ``crawl`` is included in the record ids. Each task
    rolls over to a new file after ``file_bytes``.

    Null HTML is stored as an empty payload. A null or empty URL is read back as null, and whitespace in a URL
    is read back percent-encoded. A row with a null id is always a response. Duplicate rows each get a record.
    Long pages are not truncated, other columns are ignored, and an empty input produces an empty archive.
    """
    spark = pages.sparkSession
    folder = files.qualify_path(spark, folder)
    payload = coalesce("html", lit("")).cast("binary")
    hashed_pages = pages.select(
        col("page_id").cast("long").alias("page_id"),
        make_valid_utf8("url").alias("url"),
        length(payload).alias("size"),
        sha1(payload).alias("digest"),
        payload.alias("payload"),
    )

    def write_files(rows: Iterator[tuple]) -> Iterator[tuple]:
        for first_row in rows:
            writer, captures = files.AtomicFileWriter(f"{folder}/records"), []
            for record in map(Record._make, chain([first_row], rows)):
                member = encode_record(record, crawl, date)
                captures.append(
                    (record.url, record.page_id, writer.append(member), len(member))
                )
                if writer.size >= file_bytes:
                    break
            name = writer.publish(_SUFFIX)
            yield from ((name, *capture) for capture in captures)

    with scratch_tables(spark) as scratch:
        originals = scratch.store(
            hashed_pages.filter(col("size") >= min_revisit_bytes)
            .groupBy("digest")
            .agg(
                F.max(struct("page_id", "url")).alias("original"),
                count("*").alias("copies"),
            )
            .filter("copies > 1")
        )
        is_revisit = col("page_id") < col("original.page_id")
        records = hashed_pages.join(originals, "digest", "left").select(
            "page_id",
            "url",
            when(is_revisit, REVISIT).otherwise(RESPONSE).alias("record_type"),
            "size",
            "digest",
            when(is_revisit, col("original.page_id")).alias("refers_to"),
            when(is_revisit, col("original.url")).alias("refers_to_url"),
            when(is_revisit, None).otherwise(col("payload")).alias("payload"),
        )
        captures = map_rows(records, write_files, _CAPTURES_SCHEMA)
        write_index(scratch.store(captures), f"{folder}/index", block_lines)
    return WebArchive(spark, folder)


def index_archive(
    spark: SparkSession, folder: str, block_lines: int = BLOCK_LINES
) -> "WebArchive":
    """Index the responses and revisits in externally crawled ``*.warc.gz`` files in ``folder/records``.

    Each record must be a separate gzip member, as the standard recommends. A truncated file raises an error.
    """
    folder = files.qualify_path(spark, folder)
    names = [
        name
        for name in HadoopFolder(spark, folder).names("records")
        if name.endswith(_SUFFIX)
    ]

    def scan_files(rows: Iterator[tuple]) -> Iterator[tuple]:
        for (name,) in rows:
            with files.open_file(f"{folder}/records/{name}") as source:
                for offset, member in iter_gzip_members(source):
                    if record := decode_record(member):
                        yield name, record.url, record.page_id, offset, len(member)

    files_df = create_literal_df(spark, zip(names), "file string").repartition(
        len(names) or 1
    )
    with scratch_tables(spark) as scratch:
        write_index(
            scratch.store(map_rows(files_df, scan_files, _CAPTURES_SCHEMA)),
            f"{folder}/index",
            block_lines,
        )
    return WebArchive(spark, folder)


class WebArchive:
    """Reader for an indexed web archive.

    Lookups return captures, ``(key, page_id, file, offset, length)``, to pass to ``records`` or ``pages``.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.folder = files.qualify_path(spark, folder)

    def captures_of(self, urls: DataFrame) -> DataFrame:
        """Return the captures of ``urls(url)``, including URL variants with the same ``url_key``."""
        key_ranges = urls.select(url_key(col("url")).alias("low")).withColumn(
            "high", col("low")
        )
        return search_index(key_ranges, f"{self.folder}/index")

    def captures_on(self, hosts: DataFrame) -> DataFrame:
        """Return the captures for ``hosts(host)`` and their subdomains."""
        prefixes = hosts.select(host_key(col("host")).alias("prefix")).dropna()
        key_ranges = prefixes.select(
            concat("prefix", lit(")")), concat("prefix", lit(f",{MAX_KEY_CHAR}"))
        )
        return search_index(key_ranges.toDF("low", "high"), f"{self.folder}/index")

    def records(self, captures: DataFrame) -> DataFrame:
        """Return the ``Record`` fields for each capture, using one range read per record."""
        folder = f"{self.folder}/records"

        def read_records(rows: Iterator[tuple]) -> Iterator[Record]:
            return (
                decode_record(member) for _, member in files.read_ranges(folder, rows)
            )

        # Repartition explicitly: Spark would size tasks by the small offset rows, not by the records they point to.
        num_tasks = int(captures.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        byte_ranges = checkpoint_to_shared_dir(
            captures.select("file", "offset", "length")
        )
        sorted_df = byte_ranges.repartitionByRange(
            num_tasks, "file", "offset"
        ).sortWithinPartitions("file", "offset")
        return map_rows(sorted_df, read_records, _RECORDS_SCHEMA)

    def pages(self, captures: DataFrame) -> DataFrame:
        """Return ``(page_id, url, html)`` for each capture.

        A revisit resolves to the HTML of the response it refers to, or null if that is not in this archive.
        """
        records = checkpoint_to_shared_dir(self.records(captures))
        revisits = records.filter(col("record_type") == REVISIT).drop("payload")
        candidate_captures = self.captures_of(
            revisits.select(col("refers_to_url").alias("url"))
        )
        original_ids = revisits.select(col("refers_to").alias("page_id")).distinct()
        original_captures = null_safe_join(
            candidate_captures, original_ids, ["page_id"], "semi"
        )
        payloads = (
            self.records(original_captures)
            .select("payload_digest", "payload")
            .dropna()
            .distinct()
        )
        resolved_revisits = revisits.join(
            checkpoint_to_shared_dir(payloads), "payload_digest", "left"
        )
        all_records = records.filter(col("record_type") == RESPONSE).unionByName(
            resolved_revisits
        )
        return all_records.selectExpr(
            "page_id", "url", "make_valid_utf8(string(payload)) AS html"
        )
