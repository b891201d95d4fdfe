"""Tests that staging casts a value only when the cast is lossless."""

from datetime import date
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import expr

from tests.settings import spark_settings
from tillroll.operators import staging
from tillroll.session import create_literal_df
from tillroll.sources.schemas import RAW_SCHEMAS

STAGED_NAMES = {
    "clicks": "clicks",
    "ad_spend": "ad_spend_eur",
    "date": "date",
    "id": "customer_id",
}


@pytest.fixture(params=["true", "false"], ids=["ansi", "legacy"])
def staged(spark, request):
    def stage_value(column: str, sql: str) -> object:
        table = "raw_marketing_performance"
        stage_fn = staging.stage_marketing
        if column == "id":
            table = "raw_customers"
            stage_fn = staging.stage_customers
        null_row_df = create_literal_df(
            spark, [[None] * len(RAW_SCHEMAS[table])], RAW_SCHEMAS[table]
        )
        return stage_fn(null_row_df.withColumn(column, expr(sql))).first()[
            STAGED_NAMES[column]
        ]

    with spark_settings(spark, {"spark.sql.ansi.enabled": request.param}):
        yield stage_value


@pytest.mark.parametrize(
    "column, sql, expected",
    [
        ("id", "12000000.0D", "12000000"),
        ("id", "-12.00BD", "-12"),
        ("id", "7", "7"),
        ("id", "double(null)", None),
        ("clicks", "2.0D", 2),
        ("clicks", "'-3'", -3),
        ("clicks", "null", None),
        ("ad_spend", "19.99D", Decimal("19.99")),
        ("ad_spend", "float(19.99)", Decimal("19.99")),
        ("ad_spend", "1.500BD", Decimal("1.5")),
        ("date", "'2024-02-29'", date(2024, 2, 29)),
        ("date", "timestamp_ntz '2024-02-29 23:59:00'", date(2024, 2, 29)),
    ],
)
def test_lossless_casts_succeed(staged, column, sql, expected):
    assert staged(column, sql) == expected


@pytest.mark.parametrize(
    "column, sql",
    [
        *(("id", sql) for sql in ("12.5D", "1e17D", "double('nan')")),
        *(
            ("clicks", sql)
            for sql in (
                "2.7D",
                "2.7BD",
                "'2.7'",
                "' 2'",
                "1e30D",
                "'99999999999999999999'",
            )
        ),
        *(
            ("ad_spend", sql)
            for sql in ("1.005D", "1.005BD", "'1.005'", "'4,95'", "100000000000L")
        ),
        *(("date", sql) for sql in ("'2024'", "'2024-1-1'", "'2023-02-29'")),
    ],
)
def test_lossy_or_invalid_casts_raise(staged, column, sql):
    with pytest.raises(
        PySparkException, match=f"column {column}:.* cannot hold the value"
    ):
        staged(column, sql)
