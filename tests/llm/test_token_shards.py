import os
import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_df,
    generate_text,
    with_conflicting_columns,
)
from tillroll.llm import jobs, tokenizing, wavelet
from tillroll.llm.token_shards import TokenCorpus, write_token_shards
from tillroll.llm.tokenizing import Encoder
from tillroll.llm.wavelet import TokenShard, encode_shard

TEXT_FRAGMENTS = [
    "a",
    "B",
    "re",
    "s",
    "'",
    "'ll",
    " ",
    "  ",
    "\n",
    "\t",
    "7",
    ".",
    "?!",
    "é",
    "×",
    "÷",
    "ʼ",
    "\u2003",
    "\u3000",
    "\x1c",
    "\u00a0",
    "\x85",
    "漢",
    "😀",
    "\x00",
]


def get_tokenizer_path(filename: str = jobs.TOKENIZER_FILE) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)


@pytest.fixture(scope="module")
def tokenizer() -> Tokenizer:
    return Tokenizer.from_file(get_tokenizer_path())


@pytest.mark.parametrize("name", [jobs.TOKENIZER_FILE, "word_bpe_49k.json"])
def test_encoder_matches_reference_tokenizer(name, monkeypatch):
    monkeypatch.setattr(tokenizing, "REMEMBERED_BYTES", 3000)
    reference = Tokenizer.from_file(get_tokenizer_path(name))
    encoder = Encoder(Path(get_tokenizer_path(name)).read_text())

    @settings(max_examples=1000)
    @given(
        st.lists(
            st.lists(
                st.sampled_from([*TEXT_FRAGMENTS, "<|endoftext|>"]), max_size=14
            ).map("".join),
            max_size=5,
        )
    )
    def assert_same_token_ids(texts):
        actual = encoder.encode(pa.array(["skipped", *texts])[1:]).to_pylist()
        assert actual == [
            reference.encode(text, add_special_tokens=False).ids for text in texts
        ]

    assert_same_token_ids()


@pytest.mark.parametrize(
    "size, symbols", [(1, 1), (64, 1), (128, 2), (1000, 3), (1500, 256), (3000, 700)]
)
def test_access_count_and_select_match_numpy_array(monkeypatch, size, symbols):
    monkeypatch.setattr(wavelet, "BLOCK_BITS", 64)
    rng = np.random.default_rng(size)
    alphabet = rng.choice(200_000, symbols, replace=False)
    tokens = np.append(alphabet, alphabet[rng.zipf(1.4, size - symbols) % symbols])
    shard = TokenShard(pa.BufferReader(encode_shard([5], np.array([size]), tokens)))

    positions = rng.integers(0, size, 200)
    assert shard.tokens().tolist() == tokens.tolist()
    assert shard.access(positions).tolist() == tokens[positions].tolist()
    for token in [*alphabet[:20], alphabet[-1], 200_001]:
        assert (
            shard.occurrences(token).tolist()
            == np.flatnonzero(tokens == token).tolist()
        )
        assert shard.count(token) == np.count_nonzero(tokens == token)
    with pytest.raises(IndexError):
        shard.access(np.array([size]))


def test_count_reads_fraction_of_compressed_shard_and_corruption_is_detected():
    tokens = np.random.default_rng(0).zipf(1.3, 5_000_000) % 50_000
    content = encode_shard([1], np.array([len(tokens)]), tokens)
    read_sizes = []

    class RecordingReader(pa.BufferReader):
        def read_at(self, size, offset):
            read_sizes.append(size)
            return super().read_at(size, offset)

    assert TokenShard(RecordingReader(content)).count(3) == np.count_nonzero(
        tokens == 3
    )
    assert 5 * sum(read_sizes) < len(content) < 1.3 * len(tokens)
    # Flip one bit to simulate corruption.
    with pytest.raises(zstandard.ZstdError):
        TokenShard(
            pa.BufferReader(content[:-9] + bytes([content[-9] ^ 1]) + content[-8:])
        ).tokens()
    with pytest.raises(ValueError, match="not a token shard"):
        TokenShard(pa.BufferReader(content[1:]))


def test_multi_shard_corpus_round_trips_in_doc_id_order(
    spark, as_if_large, tokenizer, tmp_path
):
    texts = [
        *EDGE_CASE_TEXTS,
        "# <|endoftext|> #",
        generate_text(0, 40_000),
        *(generate_text(n, n) for n in range(90)),
    ]
    rows = [
        (None, "no id"),
        *((3 * n - 20, text) for n, text in enumerate(texts)),
        (999, "twice"),
        (999, "twice"),
    ]
    docs_df = with_conflicting_columns(create_df(spark, rows[::-1]), "start", "file")
    write_token_shards(
        docs_df, str(tmp_path / "tokens"), get_tokenizer_path(), 2, shard_text_bytes=900
    )

    corpus = TokenCorpus(spark, str(tmp_path / "tokens"))
    token_ids = [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        for _, text in rows
    ]
    offsets = [0, *accumulate(map(len, token_ids))]
    stream = [token for tokens in token_ids for token in tokens]
    doc_spans = list(
        zip((doc_id for doc_id, _ in rows), offsets, token_ids, strict=False)
    )
    assert corpus.manifest.count() > 16
    assert_same_rows(
        corpus.documents().collect(),
        [
            (i, offset, len(tokens), np.array(tokens, "<u4").tobytes())
            for i, offset, tokens in doc_spans
        ],
    )
    start = len(stream) - 3000
    assert_same_rows(
        corpus.window(start, start + 4000).collect(), enumerate(stream[start:], start)
    )
    assert dict(corpus.counts([2, stream[-9], 50_000]).collect()) == {
        t: stream.count(t) for t in (2, stream[-9], 50_000)
    }
    eos_positions = [
        (i, k, offset + k)
        for i, offset, tokens in doc_spans
        for k, token in enumerate(tokens)
        if token == 2
    ]
    assert_same_rows(corpus.occurrences(2).collect(), eos_positions)


def test_job_matches_reference_tokenizer(spark, sample_shop, tokenizer):
    docs = sorted(
        jobs.read_table(spark, sample_shop, "documents")
        .select("doc_id", "text")
        .collect()
    )
    encodings = tokenizer.encode_batch(
        [doc.text for doc in docs], add_special_tokens=False
    )
    token_ids = [np.array([*encoding.ids, 2], "<u4") for encoding in encodings]
    doc_spans = zip(
        docs, [0, *accumulate(map(len, token_ids))], token_ids, strict=False
    )
    expected = [
        (doc.doc_id, offset, len(tokens), zlib.crc32(tokens))
        for doc, offset, tokens in doc_spans
    ]
    assert_same_rows(jobs.token_files(spark, sample_shop).collect(), expected)
