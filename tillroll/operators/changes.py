"""Change data capture (CDC) for orders, handling late, duplicate and out-of-order changes."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    isnotnull,
    isnull,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    row_number,
    struct,
    timestamp_diff,
    to_timestamp_ntz,
    when,
)

from tillroll.functions.calendar import month_start
from tillroll.session import checkpoint_to_shared_dir

CDC_COLUMNS = ("changed_at", "change_id", "is_deleted")


def orders_to_initial_changes(orders: DataFrame) -> DataFrame:
    """Deduplicate staged orders and convert them to change records that sort before any real change."""
    return orders.distinct().withColumns(
        {
            "changed_at": lit(None).cast("timestamp_ntz"),
            "change_id": lit(None).cast("long"),
            "is_deleted": lit(False),
        }
    )


def latest_versions(
    versions: DataFrame, key: Sequence[str] = ("order_id",)
) -> DataFrame:
    """Return the latest version per ``key`` by ``changed_at``, breaking ties by the highest ``change_id``.

    Deletes are kept as tombstones so that an older, late-arriving change cannot restore the order.
    """
    value_cols = [name for name in versions.columns if name not in key]
    latest_record = max_by(struct(*value_cols), struct("changed_at", "change_id"))
    return (
        versions.groupBy(*key)
        .agg(latest_record.alias("newest"))
        .select(*key, "newest.*")
    )


def drop_deleted_orders(versions: DataFrame) -> DataFrame:
    """Drop tombstones and CDC columns from ``latest_versions``, returning the staged order schema."""
    return versions.filter(~col("is_deleted")).drop(*CDC_COLUMNS)


def deduplicate_changes(versions: DataFrame) -> DataFrame:
    """Keep the change with the highest ``change_id`` for each order and timestamp."""
    return latest_versions(versions, ["order_id", "changed_at"]).select(
        *versions.columns
    )


def build_initial_versions(initial_changes: DataFrame) -> DataFrame:
    """Compute ``build_order_versions`` for ``orders_to_initial_changes`` output, without a window."""
    orders = drop_deleted_orders(initial_changes)
    null_ts = lit(None).cast("timestamp_ntz")
    scd_cols = [
        lit(1).cast("long").alias("version"),
        null_ts.alias("valid_from"),
        null_ts.alias("valid_to"),
    ]
    return orders.select("order_id", *scd_cols, *orders.columns[1:])


def build_order_versions(changes: DataFrame) -> DataFrame:
    """Build an SCD Type 2 order history from the output of ``deduplicate_changes``.

    Consecutive non-deleted states with equal fields collapse into one version. Versions start at 1 and are
    valid from ``valid_from`` (inclusive) to ``valid_to`` (exclusive), where null means unbounded. States are
    compared within hourly buckets first and then across buckets, so a hot key, such as an order that a faulty
    system updates continuously, is never sorted in a single task.
    """
    state = col("state")
    changed_at = col("changed_at")
    hour_window = Window.partitionBy("order_id", "hour").orderBy(changed_at)
    # The initial record has no timestamp, so it goes in a bucket that sorts before all others.
    hour = coalesce(
        timestamp_diff("HOUR", to_timestamp_ntz(lit("0001-01-01")), changed_at), lit(-1)
    )
    order_fields = when(
        ~col("is_deleted"), struct(*drop_deleted_orders(changes).columns[1:])
    )
    # A transition ("turn" in column names) is a state that differs from the previous one. Each hour's first
    # row is kept as a candidate until it can be compared with the previous bucket.
    transitions = checkpoint_to_shared_dir(
        changes.select(
            "order_id", changed_at, hour.alias("hour"), order_fields.alias("state")
        )
        .withColumns(
            {
                "opens_hour": row_number().over(hour_window) == 1,
                "before": lag(state).over(hour_window),
            }
        )
        .filter(col("opens_hour") | ~state.eqNullSafe(col("before")))
        .drop("before")
    )
    scd_cols = {
        "version": col("earlier_versions") + count(state).over(hour_window),
        "valid_from": changed_at,
        "valid_to": coalesce(lead(changed_at).over(hour_window), "next_turn"),
    }
    return (
        transitions.join(_link_hourly_buckets(transitions), ["order_id", "hour"])
        .filter(~col("opens_hour") | col("opens_with_turn"))
        .withColumns(scd_cols)
        .filter(state.isNotNull())
        .select("order_id", *scd_cols, "state.*")
    )


def orders_as_of(history: DataFrame, as_of: datetime) -> DataFrame:
    """Return a point-in-time snapshot of staged orders from the output of ``build_order_versions``."""
    as_of_ts = to_timestamp_ntz(lit(as_of.isoformat()))
    has_started = isnull("valid_from") | (col("valid_from") <= as_of_ts)
    has_not_ended = isnull("valid_to") | (as_of_ts < col("valid_to"))
    return history.filter(has_started & has_not_ended).drop(
        "version", "valid_from", "valid_to"
    )


def status_counts(versions: DataFrame) -> DataFrame:
    """Count non-deleted orders per month and status, and how many of them have been changed."""
    return (
        versions.filter(~col("is_deleted"))
        .groupBy(month_start("order_date").alias("order_month"), "order_status")
        .agg(count("*").alias("orders"), count("change_id").alias("changed_orders"))
    )


def _link_hourly_buckets(transitions: DataFrame) -> DataFrame:
    """Compute the cross-bucket context for each order and hour.

    Returns whether the hour starts with a transition, the number of versions in earlier hours, and the
    timestamp of the first transition in a later hour.
    """
    state = col("state")
    changed_at = col("changed_at")
    is_inner = ~col("opens_hour")
    asc_window = Window.partitionBy("order_id").orderBy("hour")
    desc_window = Window.partitionBy("order_id").orderBy(desc("hour"))
    starts_with_transition = col("opens_with_turn")
    version_count = col("inner_starts") + (
        starts_with_transition & isnotnull("first_state")
    ).cast("long")
    first_transition = when(starts_with_transition, col("first_moment")).otherwise(
        col("first_inner_turn")
    )
    return (
        transitions.groupBy("order_id", "hour")
        .agg(
            min_by(state, struct(changed_at)).alias("first_state"),
            max_by(state, struct(changed_at)).alias("last_state"),
            F.min(changed_at).alias("first_moment"),
            F.min(when(is_inner, changed_at)).alias("first_inner_turn"),
            count_if(is_inner & state.isNotNull()).alias("inner_starts"),
        )
        .withColumn(
            "opens_with_turn",
            ~col("first_state").eqNullSafe(lag("last_state").over(asc_window)),
        )
        .select(
            "order_id",
            "hour",
            starts_with_transition,
            (F.sum(version_count).over(asc_window) - version_count).alias(
                "earlier_versions"
            ),
            F.min(first_transition)
            .over(desc_window.rowsBetween(Window.unboundedPreceding, -1))
            .alias("next_turn"),
        )
    )
