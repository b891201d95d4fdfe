"""Data-driven attribution of first purchases.

A customer's journey consists of their dated sessions up to and including the day of their first delivered
order. If there is no such order, the journey includes all their dated sessions and does not convert.
"""

from math import ceil, comb

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_max,
    arrays_zip,
    bit_count,
    bit_get,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    explode,
    get,
    inline,
    isnotnull,
    isnull,
    lag,
    lead,
    lit,
    sequence,
    sort_array,
    when,
)

from tillroll.functions.money import safe_divide, total
from tillroll.functions.tags import traffic_source
from tillroll.operators.finance import is_delivered
from tillroll.operators.skew import skew_join
from tillroll.session import checkpoint_to_shared_dir, create_literal_df, ship_library

OTHER_CHANNEL = "Other"
SOURCES_PER_TASK = 64
NEGLIGIBLE_PROBABILITY = 1e-16

# Each sum-over-subsets round multiplies the row count by up to 2^_CHANNELS_PER_ROUND before its shuffle.
_CHANNELS_PER_ROUND = 5
_MASK_BITS = 63
_SHAPLEY_SCHEMA = (
    "channel string, journeys long, conversions long, shapley_value double"
)


def shapley_attribution(
    sessions: DataFrame, orders: DataFrame, channel_map: DataFrame
) -> DataFrame:
    """Attribute the overall conversion rate to channels by Shapley value (average marginal contribution).

    The players are the channels that occur in any journey. A coalition's value is the conversion rate of the
    journeys that use only its channels. Coalitions are encoded as bitmasks. Exact Shapley values require
    evaluating every coalition, so the work, which runs entirely in Spark, doubles with each channel.
    """
    first_touches = (
        skew_join(
            _filter_identified_sessions(sessions),
            channel_map,
            "utm_source",
            "left",
            sample=sessions,
        )
        .groupBy(
            "customer_id", coalesce("channel", lit(OTHER_CHANNEL)).alias("channel")
        )
        .agg(F.min("session_date").alias("session_date"))
    )
    channel_set_counts = checkpoint_to_shared_dir(
        _filter_journey_touchpoints(first_touches, orders)
        .groupBy("customer_id", "converts")
        .agg(sort_array(collect_list("channel")).alias("channels"))
        .groupBy("channels")
        .agg(count("*").alias("journeys"), count_if("converts").alias("conversions"))
    )
    channel_counts = sorted(
        _sum_journey_counts(
            channel_set_counts.withColumn("channel", explode("channels")), "channel"
        ).collect()
    )
    if len(channel_counts) > _MASK_BITS:
        raise ValueError(
            f"{len(channel_counts)} channels have more groups than any cluster can weigh"
        )
    shapley_values = (
        _shapley_values(channel_set_counts, [row.channel for row in channel_counts])
        if channel_counts
        else []
    )
    rows = [
        (*counts, value)
        for counts, value in zip(channel_counts, shapley_values, strict=True)
    ]
    return create_literal_df(sessions.sparkSession, rows, _SHAPLEY_SCHEMA)


def count_journey_transitions(sessions: DataFrame, orders: DataFrame) -> DataFrame:
    """Count transitions from source ``origin`` to source ``target``, ordering touches by date and source name.

    A null origin marks the start of a journey. A null target marks its end, where ``conversions`` counts the
    purchases. Touches are linked within each day first and then across days, so a customer's window
    partition holds at most one row per date.
    """
    touches = (
        _filter_identified_sessions(sessions)
        .select("customer_id", "session_date", traffic_source())
        .distinct()
    )
    daily_sources = touches.groupBy("customer_id", "session_date").agg(
        sort_array(collect_list("utm_source")).alias("sources")
    )
    sources = col("sources")
    customer_window = Window.partitionBy("customer_id").orderBy("session_date")
    daily_sources = checkpoint_to_shared_dir(
        _filter_journey_touchpoints(daily_sources, orders)
    )

    adjacent_pairs = arrays_zip(
        F.slice(sources, 1, F.size(sources) - 1), F.slice(sources, 2, F.size(sources))
    )
    intraday_transitions = daily_sources.select(
        inline(adjacent_pairs), lit(False)
    ).toDF("origin", "target", "converts")
    lag_lead_cols = {
        "before": lag("last").over(customer_window),
        "after": lead("first").over(customer_window),
    }
    linked_days = daily_sources.withColumns(
        {"first": sources[0], "last": array_max(sources)}
    ).withColumns(lag_lead_cols)
    day_start_transitions = linked_days.select("before", "first", lit(False))
    terminal_transitions = linked_days.filter(isnull("after")).select(
        "last", "after", "converts"
    )
    return (
        intraday_transitions.union(day_start_transitions)
        .union(terminal_transitions)
        .groupBy("origin", "target")
        .agg(count("*").alias("steps"), count_if("converts").alias("conversions"))
    )


def markov_attribution(sessions: DataFrame, orders: DataFrame) -> DataFrame:
    """Credit each source by its removal effect: the share of conversion probability lost if journeys end there.

    Journeys are modelled as an absorbing Markov chain with one row per observed transition. Each task
    receives the full sparse chain and a batch of sources, which it removes one at a time.
    """
    spark = sessions.sparkSession
    ship_library(spark)
    transitions = checkpoint_to_shared_dir(count_journey_transitions(sessions, orders))
    num_tasks = (
        ceil(transitions.agg(count_distinct("origin")).first()[0] / SOURCES_PER_TASK)
        or 1
    )

    def compute_task_effects(key: tuple, table: pa.Table) -> pa.Table:
        return _removal_effects(table, key[0].as_py(), num_tasks)

    effects = checkpoint_to_shared_dir(
        transitions.withColumn("task", explode(sequence(lit(0), lit(num_tasks - 1))))
        .repartition(num_tasks, "task")
        .groupBy("task")
        .applyInArrow(
            compute_task_effects,
            "utm_source string, touches long, removal_effect double",
        )
    )
    total_effect = effects.agg(F.sum("removal_effect")).scalar()
    return effects.withColumn(
        "credit_share", safe_divide("removal_effect", total_effect)
    )


def _filter_identified_sessions(sessions: DataFrame) -> DataFrame:
    return sessions.dropna(subset=["customer_id", "session_date"])


def _filter_journey_touchpoints(touches: DataFrame, orders: DataFrame) -> DataFrame:
    first_orders = (
        orders.filter(is_delivered())
        .groupBy("customer_id")
        .agg(F.min("order_date").alias("first_order"))
    )
    return (
        touches.join(first_orders, "customer_id", "left")
        .filter(isnull("first_order") | (col("session_date") <= col("first_order")))
        .withColumn("converts", isnotnull("first_order"))
    )


def _sum_journey_counts(df: DataFrame, key: str) -> DataFrame:
    return df.groupBy(key).agg(
        *[F.sum(name).alias(name) for name in ("journeys", "conversions")]
    )


def _shapley_values(
    channel_set_counts: DataFrame, channels: list[str]
) -> tuple[float, ...]:
    """Compute each channel's Shapley value.

    A sum-over-subsets transform adds each channel set's counts to all its supersets, a few bits per round.
    """
    num_channels = len(channels)
    mask = col("mask")
    extra_mask = col("extra")
    channel_bits = (
        array_contains("channels", name).cast("long") * (1 << index)
        for index, name in enumerate(channels)
    )
    coalitions = channel_set_counts.withColumn("mask", sum(channel_bits))
    for offset in range(0, num_channels, _CHANNELS_PER_ROUND):
        round_masks = [
            bits << offset
            for bits in range(1 << min(_CHANNELS_PER_ROUND, num_channels - offset))
        ]
        supersets = coalitions.withColumn("extra", explode(lit(round_masks))).filter(
            mask.bitwiseAND(extra_mask) == 0
        )
        coalitions = _sum_journey_counts(
            supersets.withColumn("mask", mask + extra_mask), "mask"
        )

    # Marginal contributions are v(S + i) - v(S), so a coalition's value is added for each member (as the last
    # to join) and subtracted for each non-member (as the next to join).
    weights = lit(
        [
            1 / (num_channels * comb(num_channels - 1, size))
            for size in range(num_channels)
        ]
    )
    member_weight = get(weights, bit_count(mask) - 1)
    non_member_weight = -get(weights, bit_count(mask))

    def shapley_value(channel_index: int) -> Column:
        weight = when(bit_get(mask, lit(channel_index)) == 1, member_weight).otherwise(
            non_member_weight
        )
        return total(weight * safe_divide("conversions", "journeys"))

    return coalitions.agg(*map(shapley_value, range(num_channels))).first()


def _removal_effects(
    transitions: pa.Table, task_index: int, num_tasks: int
) -> pa.Table:
    """Compute touch counts and removal effects for every ``num_tasks``-th source, starting at ``task_index``.

    The last state index represents both the start and the end of a journey.
    """
    sources = transitions["origin"].drop_null().unique().sort()
    start_end_state = len(sources)
    origins, targets = (
        pc.index_in(transitions[name], sources).fill_null(start_end_state).to_numpy()
        for name in ("origin", "target")
    )
    touch_counts = np.bincount(origins, transitions["steps"].to_numpy())
    transition_probs, conversion_probs = (
        transitions[name].to_numpy() / touch_counts[origins]
        for name in ("steps", "conversions")
    )

    def conversion_probability(removed_state: int) -> float:
        """Propagate the state distribution until convergence. The unabsorbed probability mass bounds the error."""
        state_probs = (np.arange(start_end_state + 1) == start_end_state).astype(float)
        converted_mass = 0.0
        while state_probs.sum() > NEGLIGIBLE_PROBABILITY:
            origin_probs = state_probs[origins]
            converted_mass += (origin_probs * conversion_probs).sum()
            state_probs = np.bincount(
                targets, origin_probs * transition_probs, start_end_state + 1
            )
            state_probs[[removed_state, start_end_state]] = 0
        return converted_mass

    assigned_states = np.arange(task_index, start_end_state, num_tasks)
    baseline_prob = conversion_probability(start_end_state)
    effects = [
        1 - conversion_probability(state) / baseline_prob if baseline_prob else None
        for state in assigned_states
    ]
    columns = [
        sources.take(assigned_states),
        touch_counts[assigned_states].astype(np.int64),
        pa.array(effects, pa.float64()),
    ]
    return pa.table(columns, ["utm_source", "touches", "removal_effect"])
