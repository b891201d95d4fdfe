from collections import Counter
from pathlib import Path

import pytest

import corpus_pipeline
from tests.comparing import assert_same_rows
from tests.interrupting import stop_at_commit
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    create_df,
    generate_text,
    split_on_whitespace,
    with_conflicting_columns,
)
from tillroll import cli
from tillroll.llm import jobs
from tillroll.llm.__main__ import JOBS

SCHEMAS = {
    "documents": DOCUMENTS_SCHEMA,
    "labels": "doc_id long, quality int",
    "benchmark": "item_id long, text string",
    "pages": "page_id long, url string, html string",
}


@pytest.fixture(scope="module", params=[0, 1], ids=["no rows", "a row of nulls"])
def blank_tables(spark, tmp_path_factory, request) -> tuple[str, int]:
    data_dir = tmp_path_factory.mktemp("blank")
    for name, schema in SCHEMAS.items():
        rows = [(None,) * len(schema.split(","))] * request.param
        create_df(spark, rows, schema).write.parquet(str(data_dir / f"{name}.parquet"))
    return str(data_dir), request.param


@pytest.mark.parametrize("name", JOBS)
def test_every_job_handles_empty_and_all_null_tables(spark, blank_tables, name):
    data_dir, row_count = blank_tables
    assert len(JOBS[name](spark, data_dir).collect()) == row_count


def test_cli_forwards_job_options(spark, blank_tables, tmp_path, monkeypatch, capsys):
    monkeypatch.setattr(cli, "build_session", lambda master, settings: spark)
    data_dir, row_count = blank_tables
    cli.main(["web_archive", data_dir, f"--output-dir={tmp_path}"], JOBS)
    assert "payload_digest" in capsys.readouterr().out
    assert len(list(tmp_path.glob("records/*.warc.gz"))) == row_count


def test_pipeline_returns_no_rows_for_empty_and_all_null_tables(spark, blank_tables):
    assert corpus_pipeline.run(spark, blank_tables[0]).collect() == []


def test_interrupted_run_resumes_after_last_completed_stage(
    spark, tmp_path, monkeypatch
):
    started_stages = []

    def make_drop_stage(doc_id: int):
        def stage(spark, docs, sf_dir):
            started_stages.append(doc_id)
            return docs.filter(docs.doc_id != doc_id)

        return f"without_{doc_id}", stage

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [make_drop_stage(doc_id) for doc_id in range(3)]
    )
    create_df(spark, enumerate("abcd")).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    data_dir = str(tmp_path)
    output_dir = str(tmp_path / "out")

    with stop_at_commit(1):
        corpus_pipeline.run(spark, data_dir, output_dir)
    assert [table.name for table in tmp_path.glob("out/without_*")] == ["without_0"]
    with pytest.raises(FileExistsError, match="earlier run"):
        corpus_pipeline.run(spark, data_dir, output_dir)
    assert corpus_pipeline.run(spark, data_dir, output_dir, resume=True).collect() == [
        (3, "d")
    ]
    assert started_stages == [0, 1, 1, 2]


def test_each_stage_removes_exactly_the_expected_documents(spark, tmp_path: Path):
    item = generate_text(-1, 25)
    clean = {
        i: generate_text(10 + i, 30_000 if i == 7 else 60 + i) for i in range(90)
    } | {None: generate_text(5, 50)}
    # Generate synthetic low-quality documents by inserting symbols between words.
    low_quality = {
        100 + i: generate_text(200 + i, 50).replace(" ", " | ") for i in range(24)
    } | dict(enumerate(EDGE_CASE_TEXTS, 150))
    duplicates = {200: clean[1], 201: clean[2].upper(), 202: f"{clean[7]} and more"}
    contaminated = {300 + i: f"{generate_text(300 + i, 90)} {item}" for i in range(3)}
    texts = clean | low_quality | duplicates | contaminated
    rows = [
        (i, text, None, ["a", "a", "b", "c", None][n % 5], len(text or ""))
        for n, (i, text) in enumerate(texts.items())
    ]
    tables = {
        "documents": rows + rows[3:4],
        "labels": [(i, int(i < 100)) for i in range(0, 124, 2)],
        "benchmark": [(0, item)],
    }
    for name, table_rows in tables.items():
        input_df = with_conflicting_columns(
            create_df(spark, table_rows, SCHEMAS[name]), "kept", "row", "size", "rank"
        )
        input_df.write.parquet(str(tmp_path / f"{name}.parquet"))

    sharded_df = corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "out"))

    *filtered_dfs, mixed_df, _ = (
        spark.read.parquet(str(tmp_path / "out" / name))
        for name, _ in corpus_pipeline.STAGES
    )
    columns = jobs.read_table(spark, str(tmp_path), "documents").columns
    for stage_df, expected in zip(
        filtered_dfs,
        (clean | duplicates | contaminated, clean | contaminated, clean),
        strict=True,
    ):
        assert stage_df.columns == columns
        assert_same_rows(
            stage_df.select("doc_id", "text").collect(),
            [*expected.items(), (3, clean[3])],
        )

    word_count = sum(
        len(split_on_whitespace(row.text))
        for row in mixed_df.collect()
        if row.n_chars == len(row.text)
    )
    assert mixed_df.columns == columns
    assert word_count == pytest.approx(
        sum(len(split_on_whitespace(text)) for text in clean.values()), abs=2
    )
    assert_same_rows(sharded_df.select(*columns).collect(), mixed_df.collect())
    shard_sizes = Counter(row.shard for row in sharded_df.collect())
    assert (
        len(shard_sizes) == 8
        and max(shard_sizes.values()) - min(shard_sizes.values()) <= 1
    )
