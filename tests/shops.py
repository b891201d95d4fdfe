"""Small shop datasets for tests. All customers, orders, codes and malformed lines are synthetic."""

import random
import uuid
from collections.abc import Mapping, Sequence
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from tillroll.sources.schemas import INPUT_SCHEMAS

Tables = Mapping[str, Sequence[tuple]]


def write_shop_tables(base_dir: Path, tables: Tables, files: int = 1) -> str:
    """Write all input tables as Parquet. Tables missing from ``tables`` are written empty."""
    for table_name in INPUT_SCHEMAS:
        for part in range(files):
            append_parquet_file(
                base_dir, table_name, tables.get(table_name, [])[part::files]
            )
    return str(base_dir)


def append_parquet_file(base_dir: Path, table_name: str, rows: Sequence[tuple]) -> Path:
    """Append a Parquet file to a table. Dates may be ISO strings, and decimals may be ints or floats."""
    schema = to_arrow_schema(INPUT_SCHEMAS[table_name])

    def cast_value(value: object, data_type: pa.DataType) -> object:
        if value is not None and pa.types.is_decimal(data_type):
            return Decimal(str(value))
        return (
            date.fromisoformat(value)
            if isinstance(value, str) and pa.types.is_date(data_type)
            else value
        )

    records = [
        {
            f.name: cast_value(value, f.type)
            for f, value in zip(schema, row, strict=True)
        }
        for row in rows
    ]
    table_dir = Path(base_dir, f"{table_name}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    # Write to a temporary file and rename it so a running streaming query never sees a partial file.
    temp_path = table_dir / "_draft"
    pq.write_table(pa.Table.from_pylist(records, schema), temp_path)
    return temp_path.rename(table_dir / f"{uuid.uuid4().hex}.parquet")


def worked_example() -> dict[str, list[tuple]]:
    """Return a dataset small enough to verify by hand: ten orders, each covering a different edge case."""
    return {
        "raw_customers": [
            (1, "2024-01-05", "Search Ads", "France", 34, "F"),
            (2, "2024-01-31", "Social Ads", "Belgique", 41, "M"),
            (3, "2024-01-20", "Organic", "Suisse", 29, "F"),
            (4, "2024-02-10", "Social Ads", "France", 52, "M"),
            (5, "2024-02-15", "Organic", "France", None, None),
            (9, "2024-01-10", "Search Ads", "France", 23, "F"),
            (10, "2024-01-12", "Social Ads", "Suisse", 38, "M"),
        ],
        "raw_products": [(1, "Lamp", "Home", 40, 120), (2, "Mug", "Kitchen", 20, 60)],
        "raw_orders": [
            (101, 1, "s1", "2024-01-15", "Delivered", "card", 5, None),
            (102, 1, "s2", "2024-02-01", "Delivered", "card", 0, "WELCOME"),
            (103, 2, "s3", "2024-02-01", "Delivered", "wallet", 5, None),
            (104, 3, None, "2024-01-25", "Delivered", "card", 9, ""),
            (105, 4, "s404", "2024-03-02", "Delivered", "card", 0, None),
            (106, 9, None, "2024-01-16", "Delivered", "card", 5, None),
            (107, 10, None, "2024-03-05", "Delivered", "transfer", 9, None),
            (108, 5, None, "2024-03-06", "Returned", "card", 5, None),
            (109, 99, None, "2024-03-07", "Delivered", "card", 5, None),
            (110, 3, None, "2024-03-08", "Cancelled", "card", 9, None),
        ],
        "raw_order_items": [
            (1, 101, 1, 2, "Delivered", 120, 20, 40),
            (2, 101, 2, 1, "Cancelled", 60, 10, 20),
            (3, 102, 2, 1, "Delivered", 60, 10, 20),
            (4, 103, 1, 1, "Delivered", 121, 21, 40),
            (5, 103, 2, 1, None, 60.5, 10.5, 20),
            (6, 104, 1, 1, "Delivered", 108.1, 8.1, 40),
            (7, 105, 1, 4, "Delivered", 120, 20, 40),
            (8, 106, 2, 1, "Cancelled", 60, 10, 20),
            (9, 107, 1, 2, "Delivered", 108.1, 8.1, 40),
            (10, 108, 2, 1, "Returned", 60, 10, 20),
            (11, 109, 2, 1, "Delivered", 60, 10, 20),
        ],
        "raw_web_sessions": [
            ("s0", 1, "2024-01-13", "Social", "CPC", "Winter", "mobile", 2),
            ("s1", 1, "2024-01-15", "Search", "CPC", "Brand", "desktop", 5),
            ("s2", 1, "2024-02-01", "SOCIAL", "cpc", None, "mobile", 3),
            ("s3", 2, "2024-02-01", None, None, None, "tablet", 1),
        ],
        "raw_marketing_performance": [
            ("2024-01-15", "Search Ads", 30, 3000, 60),
            ("2024-01-15", "Social Ads", 20, 4000, 40),
            ("2024-01-16", "Search Ads", 10, 1000, 20),
            ("2024-01-17", "Search Ads", 100, 9000, 150),
            ("2024-01-25", "Social Ads", 25, 5000, 50),
            ("2024-02-01", "Social Ads", 35, 7000, 70),
            ("2024-03-02", "Search Ads", 60, 6000, 120),
            ("2024-03-05", "Video Ads", 0, 0, 0),
        ],
        "raw_email_engagement": [
            (1, 1, "2024-01-06", "welcome", "open"),
            (2, 2, "2024-02-02", "newsletter", "click"),
            (9, 1, "2024-01-25", "promo", "click"),
            (10, 1, "2024-01-25", "cart", "click"),
        ],
        "channel_map": [
            ("search", "Search Ads"),
            ("social", "Social Ads"),
            ("video", "Video Ads"),
        ],
    }


def null_filled_tables() -> dict[str, list[tuple]]:
    """Return a dataset with one delivered order for one customer and nulls in all other nullable columns."""
    return {
        "raw_customers": [(1, *[None] * 5)],
        "raw_products": [(1, *[None] * 4)],
        "raw_orders": [
            (1, 1, None, None, "Delivered", None, None, None),
            (2, *[None] * 7),
        ],
        "raw_order_items": [
            (1, 1, 1, None, "Delivered", None, None, None),
            (2, *[None] * 7),
        ],
        "raw_web_sessions": [(None,) * 8],
        "raw_marketing_performance": [(None,) * 5],
        "raw_email_engagement": [(1, *[None] * 4)],
        "order_changes": [(1, 3, datetime(2025, 1, 1), False, *[None] * 7)],
        "landing_csv": [("", 2, "orders", "")],
    }


def generate_messy_tables(seed: int = 7) -> dict[str, list[tuple]]:
    """Generate random tables with nulls, duplicates, orphaned foreign keys, edge-case strings and skew.

    A hot key accounts for about a third of a table's rows.
    """
    rng = random.Random(seed)

    def choice_or_null(*values: object) -> object:
        return None if rng.random() < 0.06 else rng.choice(values)

    def random_key(max_id: int) -> int | None:
        return choice_or_null(1, rng.randint(-1, max_id + 3), rng.randint(1, max_id))

    def random_date() -> date | None:
        # Skip March and April so that every time series has gaps.
        return choice_or_null(
            date(2023, 11, 20) + timedelta(rng.choice([*range(100), *range(165, 260)]))
        )

    def random_amount() -> Decimal | None:
        return choice_or_null(
            0,
            Decimal("0.03"),
            Decimal("-0.09"),
            *[Decimal(rng.randint(-500, 30_000)) / 100] * 6,
        )

    def random_status() -> str | None:
        return choice_or_null(
            *["Delivered"] * 9,
            "Cancelled",
            "Returned",
            "Shipped",
            "cancelled",
            "Delivered ",
        )

    def random_channel() -> str | None:
        return choice_or_null(
            "Search Ads", "Search Ads", "Social Ads", "social ads", "video", ""
        )

    def random_order_fields() -> tuple:
        session_id = choice_or_null(None, None, "s2", *[f"s{rng.randint(1, 420)}"] * 3)
        discount_code = choice_or_null(
            None, "", "NO_CODE", 'A,"B"', "ÉTÉ", "\\N", " padded ", "two\r\nlines"
        )
        return (
            random_key(60),
            session_id,
            random_date(),
            random_status(),
            choice_or_null("card", "wallet"),
            random_amount(),
            discount_code,
        )

    def random_session() -> tuple:
        source = choice_or_null(
            "Search",
            "SEARCH",
            " search",
            "social",
            "Video",
            "",
            "ÉTÉ",
            "organic/direct",
            "start",
        )
        utm_tags = (
            source,
            choice_or_null("CPC", "none", ""),
            choice_or_null("Noël", "x" * 2000, "～", "\U0001f600"),
        )
        session_id = choice_or_null("s1", *[f"s{rng.randint(1, 400)}"] * 2)
        return (
            session_id,
            random_key(60),
            random_date(),
            *utm_tags,
            choice_or_null("mobile", "Mobile"),
            choice_or_null(-1, 0, 1, 1, 2, 7, 10**12),
        )

    def add_duplicates(rows: list[tuple], first_row_copies: int = 0) -> list[tuple]:
        all_rows = (
            rows + rng.choices(rows, k=len(rows) // 10) + rows[:1] * first_row_copies
        )
        return rng.sample(all_rows, len(all_rows))

    def random_email_event() -> tuple:
        event_types = (
            "sent",
            "sent",
            "open",
            "click",
            "click",
            "bounce",
            "unsubscribe",
            "OPEN",
        )
        return (
            rng.randint(1, 200),
            random_key(60),
            random_date(),
            choice_or_null("cart", "Cart", ""),
            choice_or_null(*event_types),
        )

    def random_order_change() -> tuple:
        order_id = random_key(330) or 5
        delay = timedelta(hours=rng.randint(0, 3), microseconds=rng.randint(0, 1))
        return (
            order_id,
            datetime(2025, 1, 1) + delay,
            rng.random() < 0.3,
            *random_order_fields(),
        )

    countries = ("France", "France", "Belgique", "Suisse", "FRANCE", "Suisse ", "")
    product_names = (
        'say "hi", twice',
        "back\\slash\\",
        "line\nbreak",
        " ",
        "",
        "null",
        '"',
        "#tag",
        "cr\rinside",
    )
    channel_map = {
        "search": "Search Ads",
        "été": "Search Ads",
        "social": "Social Ads",
        "tv": "TV",
    }
    hot_key_order = (1, 1, "s3", date(2024, 1, 31), "Delivered", "card", 0, None)
    tables = {
        "raw_customers": [
            (
                i,
                random_date(),
                random_channel(),
                choice_or_null(*countries),
                choice_or_null(-1, 30, 999),
                choice_or_null("F", "M", ""),
            )
            for i in range(1, 61)
        ],
        "raw_products": [
            (
                i,
                choice_or_null(*product_names),
                choice_or_null("Home", "home"),
                random_amount(),
                random_amount(),
            )
            for i in range(1, 41)
        ],
        "raw_orders": add_duplicates(
            [hot_key_order, *[(i, *random_order_fields()) for i in range(2, 301)]], 150
        ),
        "raw_order_items": add_duplicates(
            [
                (
                    i,
                    random_key(300),
                    random_key(40),
                    choice_or_null(-1, 0, 1, 1, 2, 24),
                    random_status(),
                    random_amount(),
                    random_amount(),
                    random_amount(),
                )
                for i in range(900)
            ],
            40,
        ),
        "raw_web_sessions": add_duplicates([random_session() for _ in range(900)], 40),
        "raw_marketing_performance": add_duplicates(
            [
                (
                    random_date(),
                    random_channel(),
                    random_amount(),
                    choice_or_null(0, 900),
                    choice_or_null(0, 30),
                )
                for _ in range(600)
            ]
        ),
        "raw_email_engagement": add_duplicates(
            [random_email_event() for _ in range(900)]
        ),
        "order_changes": add_duplicates(
            [(i, *random_order_change()) for i in range(240)], 30
        ),
        "landing_csv": _generate_messy_lines(rng),
        "channel_map": list(channel_map.items()),
        "email_holdout": add_duplicates(
            [
                (i, campaign_type, random_date(), choice_or_null(True, False))
                for i in range(2, 65)
                for campaign_type in ("cart", "Cart", "")
            ]
        ),
    }
    return tables | {
        "trial_orders": tables["raw_orders"],
        "trial_order_items": tables["raw_order_items"],
    }


def _generate_messy_lines(rng: random.Random) -> list[tuple]:
    valid_fields = {
        "orders": [
            "7",
            "1",
            "s1",
            "2024-02-29",
            "Delivered",
            "card",
            "4.95",
            '"A,""B"""',
        ],
        "order_items": ["7", "1", "2", "-3", "Delivered", "12", "2.0", '"0.50"'],
        "refunds": ["7"] * 8,
    }
    edge_cases = [
        "",
        '""',
        '"',
        'a"b',
        '"a"b',
        " 1",
        "1,5",
        '"1,5"',
        "2023-02-29",
        "2024-2-1",
        "1.234",
        "+1",
        "١",
    ]
    edge_cases += [
        "12345678901",
        "9999999999",
        ".5",
        "5.",
        "1e3",
        "é\\",
        '""""',
        "2024-01-01 ",
        "-0",
    ]
    rows = []
    for feed, fields in valid_fields.items():
        for i in range(300):
            line = ",".join(
                rng.choice(edge_cases) if rng.random() < 0.1 else field
                for field in fields
            )
            rows.append((f"{feed}_{i % 2}.csv", i // 2 + 1, feed, line))
    return rows
