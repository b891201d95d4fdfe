"""Helpers for building small synthetic test corpora from random syllables."""

import random
import re
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import lit

from tillroll.session import create_literal_df

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\r\n\v\f ",
    "one",
    "ONE  two\tthree",
    "École été\u00a0\u2003 İ 漢字 😀 x\x00y",
    "a b c d e",
)

_SYLLABLES = [consonant + vowel for consonant in "bdfgklmnprstvz" for vowel in "aeiou"]


def generate_words(
    seed: int, count: int, syllables: Sequence[str] = _SYLLABLES
) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(count)]


def generate_text(seed: int, count: int) -> str:
    return " ".join(generate_words(seed, count))


def substitute_words(
    words: Sequence[str], positions: Iterable[int], tag: object = ""
) -> list[str]:
    position_set = set(positions)
    return [
        f"xx{tag}y{pos}" if pos in position_set else word
        for pos, word in enumerate(words)
    ]


def split_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def create_df(
    spark: SparkSession,
    rows: Iterable[Sequence],
    schema: str = "doc_id long, text string",
) -> DataFrame:
    return create_literal_df(spark, rows, schema).repartition(3)


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    return df.withColumns({name: lit(f"own {name}") for name in names})


def collect_by_id(df: DataFrame) -> dict[int | None, Row]:
    return {row[0]: row for row in df.collect()}


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def fetch_sql_rows(data_dir: str | Path, table: str, sql: str) -> list[tuple]:
    path = Path(data_dir, f"{table}.parquet")
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW {table} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
        )
        return connection.execute(sql).fetchall()
