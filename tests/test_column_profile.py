"""Tests that column profiling returns exact counts and bounds the number of values per task."""

import re

import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import SparkSession

from tests.settings import spark_settings
from tests.watching import max_fixed_shuffle_partitions, recorded_plans
from tillroll.operators import quality, skew
from tillroll.plans import ingest
from tillroll.session import create_literal_df
from tillroll.sources.csv_files import write_csv
from tillroll.sources.schemas import RAW_SCHEMAS


def reference_profile(
    table_name: str, column_names: list[str], rows: list[tuple]
) -> list[tuple]:
    columns = {name: [row[i] for row in rows] for i, name in enumerate(column_names)}
    return [
        (table_name, name, len(rows), values.count(None), len(set(values) - {None}))
        for name, values in columns.items()
    ]


@pytest.mark.usefixtures("as_if_large")
def test_high_cardinality_columns_are_counted_in_bounded_partitions(spark, monkeypatch):
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 250)
    monkeypatch.setattr(quality, "FEW_VALUES", 100)
    df = spark.range(3_000).selectExpr(
        "id % 7 AS few",
        "id",
        "CASE id % 3 WHEN 0 THEN '' WHEN 1 THEN string(id) END AS skewed",
        "date(null) AS blank",
    )
    with recorded_plans() as plans:
        profile = quality.profile_columns(df, "numbers").collect()
    assert profile == [
        ("numbers", "few", 3_000, 0, 7),
        ("numbers", "id", 3_000, 0, 3_000),
        ("numbers", "skewed", 3_000, 1_000, 1_001),
        ("numbers", "blank", 3_000, 3_000, 0),
    ]
    assert (
        max_fixed_shuffle_partitions(plans, "id")
        == max_fixed_shuffle_partitions(plans, "skewed")
        >= 12
        and max_fixed_shuffle_partitions(plans, "few") == 0
    )


@pytest.mark.parametrize("few_values", [-1, 100])
@pytest.mark.parametrize(
    "rows", [[], [(None, None)] * 2, [(1, ""), (None, "a"), (2, "A"), (3, None)] * 2]
)
def test_edge_case_counts_match_for_high_and_low_cardinality(
    spark, monkeypatch, rows, few_values
):
    monkeypatch.setattr(quality, "FEW_VALUES", few_values)
    profile_df = quality.profile_columns(
        create_literal_df(spark, rows, "id long, count string"), "odd"
    )
    assert profile_df.collect() == reference_profile("odd", ["id", "count"], rows)


@pytest.mark.usefixtures("as_if_large")
def test_load_skips_estimation_scan_and_samples_table_once(
    spark, monkeypatch, tmp_path
):
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 250)
    monkeypatch.setattr(quality, "FEW_VALUES", 100)
    # Every order is duplicated. A third belong to one guest account, and half have a null session ID.
    other_fields = (None, "", "card", None, None)
    orders = [
        (n, n if n % 3 else 0, f"s{n}" if n % 2 else None, *other_fields)
        for n in range(900)
    ]
    tables = dict.fromkeys(RAW_SCHEMAS, []) | {"raw_orders": orders * 2}
    for name, rows in tables.items():
        write_csv(
            create_literal_df(spark, rows, RAW_SCHEMAS[name]), f"{tmp_path}/{name}"
        )

    with spark_settings(
        spark, {"spark.sql.maxMetadataStringLength": "1000"}
    ), recorded_plans() as plans:
        profile = ingest.load_raw_csv(spark, str(tmp_path)).collect()
    expected = [
        reference_profile(name, RAW_SCHEMAS[name].names, rows)
        for name, rows in tables.items()
    ]
    assert profile == [row for table_profile in expected for row in table_profile]
    assert sum("Sample " in plan for plan in plans) == 1
    # Five scans: the sample, the shared aggregation, and one for each of the three ID columns.
    assert "".join(plans).count("raw_orders.parquet]") == 5
    assert re.findall(r"hashpartitioning\((\w+)#\w+, _salt", plans[-1]) == [
        "customer_id"
    ]


def test_load_respects_session_config_and_leaves_session_usable_for_mllib(
    spark, tmp_path
):
    for name, schema in RAW_SCHEMAS.items():
        rows = [(n, *[None] * 4) for n in range(3)] if name == "raw_products" else []
        write_csv(
            create_literal_df(spark, rows, schema).coalesce(1), f"{tmp_path}/{name}"
        )
    # A builder can also apply Spark core configs to a running session, which ``conf.set`` would reject.
    settings = {
        "spark.sql.files.maxRecordsPerFile": "1",
        "spark.checkpoint.dir": f"{tmp_path}/shared",
    }
    spark = SparkSession(
        spark.sparkContext, spark._jsparkSession.newSession(), settings
    )
    ingest.load_raw_csv(spark, str(tmp_path), f"{tmp_path}/out")
    assert (
        len(spark.read.parquet(f"{tmp_path}/out/raw_products.parquet").inputFiles())
        == 3
    )

    labelled_df = spark.range(4).selectExpr("id", "id % 2 AS label")
    training_df = VectorAssembler(inputCols=["id"], outputCol="features").transform(
        labelled_df
    )
    assert (
        len(
            LogisticRegression(maxIter=1)
            .fit(training_df)
            .transform(training_df)
            .collect()
        )
        == 4
    )
