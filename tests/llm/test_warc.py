import gzip
import hashlib
import io
from base64 import b32encode
from email.parser import BytesHeaderParser
from pathlib import Path

import pytest
from pyspark.sql.functions import col

from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    create_df,
    generate_text,
    fetch_sql_rows,
    with_conflicting_columns,
)
from tests.settings import spark_settings
from tillroll.llm import jobs
from tillroll.llm.capture_index import url_key
from tillroll.llm.definitions import WEB_ARCHIVE_SQL
from tillroll.llm.warc import WebArchive, index_archive, write_archive
from tillroll.llm.warc_records import (
    RESPONSE,
    Record,
    decode_record,
    encode_record,
    iter_gzip_members,
)

PAGES_SCHEMA = "page_id long, url string, html string"
HOSTS = (
    "example.org",
    "blog.example.org",
    "example-shop.org",
    "example.com",
    "a.b.example.com",
)
# All pages are synthetic, including the one whose body mimics a WARC record.
REGULAR_PAGES = [
    (i, f"https://{HOSTS[i % 5]}/{i % 50}/p{i}", f"<p>{generate_text(i, 30)}</p>")
    for i in range(200)
]
REPEATED_URL_PAGES = [
    (1000 + i, "http://example.net/", "é" * 500 if i % 2 else "x" * 999)
    for i in range(110)
]
EDGE_CASE_PAGES = [
    (2000, None, None),
    (2001, "no-scheme", ""),
    (
        2002,
        "http://example.edu/é?q=😀",
        "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n\x00",
    ),
    (-5, "http://example.edu/long", generate_text(1, 300_000)),
    (2003, None, generate_text(1, 300_000)),
]
ALL_PAGES = [*REGULAR_PAGES, *REPEATED_URL_PAGES, *EDGE_CASE_PAGES]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> Path:
    archive_dir = tmp_path_factory.mktemp("archive")
    pages_df = with_conflicting_columns(
        create_df(spark, ALL_PAGES, PAGES_SCHEMA), "digest", "payload", "key"
    )
    with spark_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        write_archive(pages_df, str(archive_dir), file_bytes=8000, block_lines=5)
    return archive_dir


def test_all_pages_round_trip_through_index(spark, folder):
    archive = WebArchive(spark, str(folder))
    actual_df = archive.pages(
        archive.captures_of(create_df(spark, ALL_PAGES, PAGES_SCHEMA))
    )
    assert_same_rows(
        actual_df.collect(),
        [(page_id, url, html or "") for page_id, url, html in ALL_PAGES],
    )


def test_output_files_are_standard_warc(folder):
    record_types = []
    for path in folder.glob("records/*.warc.gz"):
        remaining = gzip.decompress(path.read_bytes())
        while remaining:
            raw_header, remaining = remaining.split(b"\r\n\r\n", 1)
            version, fields = raw_header.split(b"\r\n", 1)
            header = BytesHeaderParser().parsebytes(fields)
            length = int(header["Content-Length"])
            assert (
                version == b"WARC/1.1"
                and header["WARC-Date"]
                and remaining[length : length + 4] == b"\r\n\r\n"
            )
            record_types.append(header["WARC-Type"])
            remaining = remaining[length + 4 :]
    assert len(list(folder.glob("records/*.warc.gz"))) > 8
    assert (record_types.count("response"), record_types.count("revisit")) == (
        len(ALL_PAGES) - 55,
        55,
    )


def test_url_lookup_reads_only_matching_index_block(spark, tmp_path):
    archive = write_archive(
        create_df(spark, REGULAR_PAGES, PAGES_SCHEMA).coalesce(1),
        str(tmp_path),
        block_lines=5,
    )
    (index_path,) = tmp_path.glob("index/*.cdxj.gz")
    keys = [
        line.split(" ")[0]
        for line in gzip.decompress(index_path.read_bytes()).decode().splitlines()
    ]
    assert keys == sorted(keys) and len(keys) == len(REGULAR_PAGES)
    # Zero out all but the first few blocks so that reading any later block fails.
    index_path.write_bytes(
        index_path.read_bytes()[:800].ljust(index_path.stat().st_size, b"\0")
    )
    urls_df = create_df(
        spark,
        [
            ("HTTP://www.EXAMPLE.com:80/13/p13#top",),
            ("http://aaa.aaa/",),
            ("http://zzz.zzz/",),
        ],
        "url string",
    )
    assert archive.pages(archive.captures_of(urls_df)).collect() == [REGULAR_PAGES[13]]


def test_host_lookup_includes_subdomains_once_and_excludes_partial_matches(
    spark, folder
):
    hosts_df = create_df(
        spark,
        [
            ("example.org",),
            ("blog.example.org",),
            ("example.net",),
            ("xample.com",),
            (None,),
        ],
        "host string",
    )
    actual = (
        WebArchive(spark, str(folder)).captures_on(hosts_df).select("page_id").collect()
    )
    assert_same_rows(
        actual,
        [row[:1] for row in REGULAR_PAGES if row[0] % 5 < 2]
        + [row[:1] for row in REPEATED_URL_PAGES],
    )


def test_url_key_canonicalizes_to_surt(spark):
    expected = {
        "https://user@WWW.Example.org:443/A?y=2&x=1#top": "org,example)/A?x=1&y=2",
        "http://m.example.org:8080": "org,example,m):8080/",
        "example.org/a b\r\n": "org,example)/a%20b%20%20",
        None: ")/",
    }
    assert (
        dict(
            create_df(spark, zip(expected), "url string")
            .select("url", url_key(col("url")))
            .collect()
        )
        == expected
    )


def test_handles_null_ids_duplicate_rows_and_line_breaks_in_urls(spark, tmp_path):
    html = "y" * 1000
    rows = [
        (None, "http://a.example/", html),
        *[(1, "http://b.example/", html), (2, "http://c.example/\r\nX: y", html)] * 2,
    ]
    pages_df = create_df(spark, rows, PAGES_SCHEMA)
    archive = write_archive(pages_df, str(tmp_path))
    actual = (
        archive.records(archive.captures_of(pages_df))
        .select("page_id", "refers_to", "url")
        .collect()
    )
    expected = [(1, 2, "http://b.example/"), (2, None, "http://c.example/%0D%0AX:%20y")]
    assert_same_rows(actual, [(None, None, "http://a.example/"), *expected * 2])
    assert (
        archive.pages(archive.captures_of(pages_df.filter("page_id = 1"))).collect()
        == [rows[1]] * 2
    )


def test_indexes_and_reads_third_party_warc_files(spark, tmp_path):
    # Synthetic records modelled on the output of common crawlers.
    def build_gzip_member(
        record_type: str, url: str, block: bytes, *extra_headers: str
    ) -> bytes:
        header_lines = [
            "WARC/1.0",
            f"warc-type:{record_type}",
            "WARC-Record-ID: <urn:uuid:1-2>",
            f"WARC-Target-URI: {url}",
            *extra_headers,
        ]
        return gzip.compress(
            "\r\n".join(
                [*header_lines, f"Content-Length: {len(block)}\r\n\r\n"]
            ).encode()
            + block
            + b"\r\n\r\n"
        )

    html = generate_text(1, 60_000)
    http_header = b"HTTP/1.1 200 OK\r\nServer: test\r\n\r\n"
    digest_header = f"WARC-Payload-Digest: sha1:{b32encode(hashlib.sha1(html.encode()).digest()).decode()}"
    members = [
        build_gzip_member("warcinfo", "", b"software: none"),
        build_gzip_member("request", "http://a.example/", b"GET / HTTP/1.1\r\n\r\n"),
        build_gzip_member(
            "response", "http://a.example/", http_header + html.encode(), digest_header
        ),
        build_gzip_member(
            "revisit",
            "http://b.example/",
            http_header,
            digest_header,
            "WARC-Refers-To-Target-URI: http://a.example/",
        ),
        build_gzip_member("revisit", "http://c.example/", b""),
    ]
    (tmp_path / "records").mkdir()
    (tmp_path / "records" / "crawl-0.warc.gz").write_bytes(b"".join(members))
    archive = index_archive(spark, str(tmp_path))
    actual = archive.pages(
        archive.captures_on(create_df(spark, [("example",)], "host string"))
    ).collect()
    assert {row.url[7]: row.html for row in actual} == {
        "a": html,
        "b": html,
        "c": None,
    } and len(actual) == 3
    with pytest.raises(ValueError, match="ends inside"):
        list(iter_gzip_members(io.BytesIO(b"".join(members)[:-3])))


def test_decode_record_rejects_payload_digest_mismatch():
    record = Record(
        1,
        "http://example.org/",
        RESPONSE,
        2,
        hashlib.sha1(b"ab").hexdigest(),
        None,
        None,
        b"ab",
    )
    assert decode_record(encode_record(record, "a:b", "2024-01-01T00:00:00Z")) == record
    with pytest.raises(ValueError, match="digest"):
        decode_record(
            encode_record(
                record._replace(payload=b"ac"), "crawl", "2024-01-01T00:00:00Z"
            )
        )


def test_job_matches_reference_sql(spark, as_if_large, tmp_path):
    create_df(spark, ALL_PAGES, PAGES_SCHEMA).write.parquet(
        str(tmp_path / "pages.parquet")
    )
    assert_same_rows(
        jobs.web_archive(spark, str(tmp_path)).collect(),
        fetch_sql_rows(tmp_path, "pages", WEB_ARCHIVE_SQL),
    )
