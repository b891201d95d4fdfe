"""Weighted mixing of data sources, with an exact word budget per source."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    call_function,
    ceil,
    col,
    explode,
    greatest,
    isnull,
    least,
    lit,
    sequence,
    split,
    struct,
    try_divide,
    when,
    xxhash64,
)

from tillroll.llm.expressions import sanitize_text, word_count
from tillroll.llm.prefix_sums import with_prefix_sum
from tillroll.llm.scratch import scratch_tables
from tillroll.operators.frames import null_safe_join
from tillroll.operators.ranking import ordinal_rank
from tillroll.session import checkpoint_to_shared_dir, create_literal_df

Weights = Mapping[str | None, float] | Sequence[float]

_WORD_END_PATTERN = r"(?<=\S)(?=\s)"


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Compute how many words to sample from each document in ``docs(doc_id, source, text)``.

    ``weights`` maps sources to weights, defaulting to 0 for unlisted sources. If it is a list, weights are
    assigned round-robin to sources sorted by code point, nulls last. The total budget is ``share`` times the
    corpus word count, split between sources by weight. Each source's target is capped at ``max_epochs``
    times its size, and any excess is redistributed to the other sources by weight.

    Each source is repeated for as many full epochs as fit in its target. The final partial epoch samples
    documents in seeded hash order and can stop mid-document, so each source meets its rounded target exactly.

    Returns ``(doc_id, size, source_size, target, taken, source, draw)``, where ``draw`` is the sampling hash.
    Null sources and IDs are treated as ordinary values. Texts with no words have size 0 and are not sampled.
    Rows are deduplicated on ID, source and text.
    """
    weight_values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not weight_values or min(*weight_values, share, max_epochs) < 0:
        raise ValueError(
            "a mix needs weights, and no negative weight, share or number of epochs"
        )

    with scratch_tables(docs.sparkSession) as scratch:
        derived_cols = [
            _sampling_hash(docs, seed).alias("draw"),
            word_count(sanitize_text()).alias("size"),
        ]
        doc_sizes = scratch.store(
            docs.select("doc_id", "source", *derived_cols).distinct()
        )
        sources = scratch.store(
            doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
        )
        targets = scratch.store(
            _compute_targets(
                scratch.store(_assign_weights(sources, weights)), share, max_epochs
            )
        )
        doc_offsets = with_prefix_sum(
            doc_sizes, "size", "before", ["draw", "doc_id"], scratch, by=["source"]
        )

        budget = F.round("target").cast("long")
        epoch_size = greatest("source_size", lit(1))
        partial_epoch_words = least(
            greatest(budget % epoch_size - col("before"), lit(0)), "size"
        )
        sampled_words = (
            call_function("div", budget, epoch_size) * col("size") + partial_epoch_words
        )
        return checkpoint_to_shared_dir(
            null_safe_join(doc_offsets, targets, ["source"]).select(
                "doc_id",
                "size",
                "source_size",
                "target",
                sampled_words.alias("taken"),
                "source",
                "draw",
            )
        )


def mix_documents(
    docs: DataFrame,
    weights: Weights,
    share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
    epoch_column: str | None = None,
) -> DataFrame:
    """Sample and repeat the rows of ``docs`` according to ``plan_mix``, preserving all columns.

    For each source, the copy that exhausts the budget is truncated after the last sampled word.
    If set, ``epoch_column`` names a column to add or replace with each copy's zero-based epoch number.
    """
    plan = (
        plan_mix(docs, weights, share, max_epochs, seed)
        .filter("taken > 0")
        .drop("source")
    )
    hashed_docs = docs.select(
        "doc_id", _sampling_hash(docs, seed).alias("draw"), struct("*").alias("row")
    )
    # A struct key makes the join null-safe on IDs and lets it reuse the shuffle from deduplication.
    join_key = struct("draw", "doc_id").alias("key")
    last_epoch = ceil(col("taken") / col("size")).cast("int") - 1
    repeated_docs = (
        hashed_docs.select(join_key, "row")
        .dropDuplicates(["key"])
        .join(plan.select(join_key, "size", "taken"), "key")
        .withColumn("epoch", explode(sequence(lit(0), last_epoch)))
    )
    remaining_words = col("taken") - col("epoch") * col("size")
    text = col("row.text")
    output_text = when(
        remaining_words < col("size"), _truncate_to_words(text, remaining_words)
    ).otherwise(text)
    output_row = col("row").withField("text", output_text)
    if epoch_column:
        output_row = output_row.withField(epoch_column, col("epoch"))
    return repeated_docs.select(output_row.alias("row")).select("row.*")


def _sampling_hash(docs: DataFrame, seed: int) -> Column:
    """Hash each document. ``xxhash64`` skips nulls, so a flag distinguishes a null source from null text."""
    return xxhash64(
        lit(seed), docs["doc_id"], isnull(docs["source"]), docs["source"], docs["text"]
    )


def _assign_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    if isinstance(weights, Mapping):
        weights_df = create_literal_df(
            sources.sparkSession, weights.items(), "source string, weight double"
        )
        return null_safe_join(sources, weights_df, ["source"], "left").fillna(
            {"weight": 0.0}
        )
    ranked = ordinal_rank(sources, [col("source").asc_nulls_last()])
    weight_idx = ((col("rank") - 1) % len(weights)).cast("int")
    return ranked.withColumn(
        "weight", lit([float(weight) for weight in weights])[weight_idx]
    ).drop("rank")


def _compute_targets(sources: DataFrame, share: float, max_epochs: int) -> DataFrame:
    """Compute per-source targets, increasing the words per unit of weight until no more sources hit their cap."""
    max_words = (col("source_size") * max_epochs).cast("double")
    scale = 0.0
    while True:
        is_capped = max_words <= col("weight") * scale
        remaining_budget = F.sum("source_size") * share - F.sum(
            when(is_capped, max_words).otherwise(0)
        )
        new_scale = sources.agg(
            try_divide(remaining_budget, F.sum(when(~is_capped, col("weight"))))
        ).first()[0]
        if new_scale is None or new_scale <= scale:
            return sources.withColumn(
                "target", least(max_words, col("weight") * scale)
            ).drop("weight")
        scale = new_scale


def _truncate_to_words(text: Column, max_words: Column) -> Column:
    return array_join(
        F.slice(split(text, _WORD_END_PATTERN), 1, max_words.cast("int")), ""
    )
