import random
from itertools import accumulate
from pathlib import Path
from urllib.parse import urlparse

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import create_df, lower_ascii, split_on_whitespace
from tillroll.llm import files
from tillroll.llm.prefix_sums import with_prefix_sum
from tillroll.llm.scratch import scratch_tables
from tillroll.llm.tasks import rebatch_by_text_size
from tillroll.llm.training import bounded_sample
from tillroll.llm.words import spaced_alphabet, split_words


@settings(max_examples=200)
@given(st.lists(st.text("abAB é\x00\u00a0\t\n😀", max_size=12), max_size=5))
def test_word_hashes_are_equal_iff_words_are_equal(texts):
    actual = split_words(texts, spaced_alphabet())
    expected = [split_on_whitespace(lower_ascii(text)) for text in texts]
    assert actual.bounds.tolist() == [0, *accumulate(map(len, expected))]
    pairs = set(
        zip(
            (word for words in expected for word in words),
            actual.hashes.tolist(),
            strict=True,
        )
    )
    assert len(pairs) == len(dict(pairs)) == len(set(dict(pairs).values()))


@settings(max_examples=100)
@given(
    st.lists(st.lists(st.text("aé", max_size=9), max_size=6), max_size=4),
    st.integers(1, 30),
)
def test_rebatching_preserves_rows_and_exceeds_size_limit_by_at_most_one_text(
    batches, size
):
    input_batches = [
        pa.record_batch({"text": pa.array(texts, pa.string())}) for texts in batches
    ]
    output_batches = [
        batch["text"].to_pylist() for batch in rebatch_by_text_size(input_batches, size)
    ]
    assert [text for batch in output_batches for text in batch] == [
        text for batch in batches for text in batch
    ]
    assert all(
        batch and len("".join(batch[:-1]).encode()) < size for batch in output_batches
    )


def test_prefix_sums_span_partitions_within_each_group(spark, as_if_large):
    rng = random.Random(0)
    rows = [
        (rng.choice(["hot"] * 6 + ["cold", None]), pos, rng.randint(0, 9))
        for pos in range(400)
    ]
    with scratch_tables(spark) as scratch:
        df = create_df(spark, rows, "source string, place long, n long")
        actual = with_prefix_sum(
            df, "n", "before", ["place"], scratch, by=["source"]
        ).collect()
    expected = [
        sum(n for other, _, n in rows[:pos] if other == source)
        for source, pos, _ in rows
    ]
    assert [row.before for row in sorted(actual, key=lambda row: row.place)] == expected


def test_scratch_dir_is_deleted_on_failure_without_affecting_others(spark):
    with scratch_tables(spark) as other_scratch:
        other_df = other_scratch.store(spark.range(3))
        with pytest.raises(ZeroDivisionError), scratch_tables(spark) as scratch:
            scratch.store(spark.range(3))
            assert Path(urlparse(scratch.folder).path).exists()
            raise ZeroDivisionError
        assert not Path(urlparse(scratch.folder).path).exists()
        assert other_df.count() == 3


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    samples = [
        set(bounded_sample(spark.range(5000, numPartitions=n), 50).collect())
        for n in (1, 7)
    ]
    assert samples[0] == samples[1] and len(samples[0]) == 50
    assert bounded_sample(spark.range(30), 50).count() == 30


def test_retried_write_cannot_modify_published_file(spark, tmp_path):
    output_dir = files.qualify_path(
        spark, str(tmp_path / "a folder with 100% odd #name")
    )

    def start_write(content: bytes) -> files.AtomicFileWriter:
        writer = files.AtomicFileWriter(output_dir)
        writer.append(content)
        return writer

    start_write(b"lost halfway")
    names = [
        start_write(content).publish(".bin")
        for content in (b"rows a, b", b"rows b, a", b"rows a, b")
    ]
    assert names[0] == names[2] != names[1]
    assert [
        content for _, content in files.read_ranges(output_dir, [(names[0], 5, 4)])
    ] == [b"a, b"]
    assert len(list(tmp_path.glob("*/*.bin"))) == 2
