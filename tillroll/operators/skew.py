"""Skew-resistant joins and window operations using key salting.

Shop data always has hot keys: the guest account, a null session id, a record duplicated by an export.
Aggregations are unaffected, since Spark partially aggregates before the shuffle. Joins and windows need
salting: adaptive query execution (AQE) cannot split a window, nor a join that reads from or feeds an
aggregation on the join key.

Hot keys are detected from a sample and salted with each row's source partition id. Unlike a random salt,
this is deterministic across task retries. The sample only affects partitioning; results are the same
whichever keys it detects.
"""

from collections.abc import Sequence
from math import ceil
from threading import Lock
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    col,
    desc,
    explode,
    isnotnull,
    lit,
    map_from_arrays,
    monotonically_increasing_id,
    posexplode,
    row_number,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from tillroll.functions import ColumnOrName
from tillroll.sources.schemas import id_columns

# Minimum row count for a hot key. Smaller keys are cheap for a single task, whatever their share of the data.
HOT_ROWS = 20_000
SAMPLED_ROWS_PER_HOT_KEY = 20
# A key outside the top 1,000 holds under 0.1% of the rows and is shuffled without salting.
MAX_SALTED_KEYS = 1_000
# Use more salts than the partitions a key would fill, because salts hash to partitions unevenly.
SALTS_PER_FULL_PARTITION = 4
# This many narrow rows use a few hundred MB in a task that holds them in several sorts or hash tables.
ROWS_PER_TASK = 500_000

# Maps each hot key's hash to its number of salts.
HotKeys = dict[int, int]

_SALT, _SALT_2 = "_salt", "_salt_2"
_MATCHED_COLUMN = "_matched"
# xxhash64 skips nulls, so a null key hashes to the seed.
_NULL_KEY_HASH = 42

# Detected hot keys per DataFrame, cached until the DataFrame is garbage collected.
_hot_key_cache: WeakKeyDictionary[
    DataFrame, tuple[Lock, dict[tuple[str, ...], HotKeys]]
] = WeakKeyDictionary()


def skew_join(
    left: DataFrame,
    right: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    *,
    sample: DataFrame | None = None,
    right_repeats: bool = False,
) -> DataFrame:
    """Perform an inner, left, semi or anti join, salting hot keys to distribute them across tasks.

    ``sample`` is the DataFrame used to detect the hot keys of ``left``. Pass the table that ``left`` derives
    from so that all its joins share one sample. Set ``right_repeats`` if ``right`` can also have hot keys.
    """
    if how not in (
        ("inner", "left") if right_repeats else ("inner", "left", "semi", "anti")
    ):
        raise ValueError(f"a {how} join cannot be salted this way")
    keys = [on] if isinstance(on, str) else list(on)
    sample = left if sample is None else sample
    if (is_broadcastable(sample) and not right_repeats) or is_broadcastable(right):
        return left.join(right, keys, how)

    right = right.dropna(subset=keys)
    hot_left = detect_hot_keys(sample, keys)
    if how in ("inner", "semi"):
        hot_left.pop(_NULL_KEY_HASH, None)
    hot_right = detect_hot_keys(right, keys) if right_repeats else {}
    if not hot_left and not hot_right:
        return left.join(right, keys, how)

    salt_cols = []
    salt_fn = _add_salt_per_row if right_repeats else _add_salt
    if hot_left:
        left = salt_fn(left, keys, hot_left, _SALT)
        right = _replicate_hot_keys(right, keys, hot_left, _SALT)
        salt_cols.append(_SALT)
    if hot_right:
        right = salt_fn(right, keys, hot_right, _SALT_2)
        left = _replicate_hot_keys(left, keys, hot_right, _SALT_2)
        salt_cols.append(_SALT_2)
    joined_df = left.join(
        right.withColumn(_MATCHED_COLUMN, lit(True)), keys + salt_cols, how
    )
    if how == "left" and hot_right:
        # A replicated left row always matches under at least one salt, so drop its unmatched replicas.
        joined_df = joined_df.filter(
            isnotnull(_MATCHED_COLUMN) | ~_is_hot_key(keys, hot_right)
        )
    return joined_df.drop(*salt_cols, _MATCHED_COLUMN)


def mark_duplicates(
    frame: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    name: str = "is_repeat",
    sample: DataFrame | None = None,
) -> DataFrame:
    """Add a duplicate flag that is false for the first row per key by ``order_by`` and true for the rest."""

    def is_duplicate(*extra_keys: ColumnOrName) -> Column:
        return (
            row_number().over(Window.partitionBy(*keys, *extra_keys).orderBy(*order_by))
            > 1
        )

    hot = detect_hot_keys(frame if sample is None else sample, keys)
    if not hot:
        return frame.withColumn(name, is_duplicate())

    # Rank hot keys in two stages: within each salt, then across only the first row of each salt in one task.
    is_hot = _is_hot_key(keys, hot)
    hot_df = (
        _add_salt(frame.filter(is_hot), keys, hot, _SALT)
        .withColumn(name, is_duplicate(_SALT))
        .withColumn(name, col(name) | is_duplicate(when(col(name), col(_SALT))))
    )
    return (
        frame.filter(~is_hot)
        .withColumn(name, is_duplicate())
        .unionByName(hot_df.drop(_SALT))
    )


def repartition_by_row_count(
    frame: DataFrame,
    keys: Sequence[str],
    rows: int,
    sample: DataFrame | None = None,
    has_nulls: bool = True,
) -> DataFrame:
    """Repartition by ``keys`` for a step that holds up to ``rows`` rows, targeting ``ROWS_PER_TASK`` per task.

    AQE sizes tasks by compressed bytes, but narrow rows take twenty times as much space in memory.
    Keys that are hot in ``sample`` are salted across several tasks. Omit ``sample`` if no key can be hot.
    Set ``has_nulls=False`` if the sample's null keys were dropped from ``frame`` and so need no salting.
    """
    if rows <= ROWS_PER_TASK:
        return frame
    num_partitions = max(
        ceil(rows / ROWS_PER_TASK), frame.sparkSession.sparkContext.defaultParallelism
    )
    hot = {} if sample is None else detect_hot_keys(sample, keys)
    if not has_nulls:
        hot.pop(_NULL_KEY_HASH, None)
    if hot:
        return (
            _add_salt(frame, keys, hot, _SALT)
            .repartition(num_partitions, *keys, _SALT)
            .drop(_SALT)
        )
    return frame.repartition(num_partitions, *keys)


def detect_hot_keys(frame: DataFrame, keys: Sequence[str]) -> HotKeys:
    """Detect keys, including null, that have over ``HOT_ROWS`` rows and would fill half a shuffle partition.

    All id columns of the DataFrame are checked in the same scan, and the results are cached for later joins.
    """
    if frame.isStreaming or is_broadcastable(frame):
        return {}
    lock, cache = _hot_key_cache.setdefault(frame, (Lock(), {}))
    with lock:
        if tuple(keys) not in cache:
            uncached_key_sets = sorted(
                {tuple(keys), *((name,) for name in id_columns(frame.columns))}
                - cache.keys()
            )
            cache.update(
                zip(
                    uncached_key_sets,
                    _sample_hot_keys(frame, uncached_key_sets),
                    strict=True,
                )
            )
    return dict(cache[tuple(keys)])


def is_broadcastable(frame: DataFrame) -> bool:
    """Return whether Spark's size estimate is within the broadcast threshold, where skew is harmless."""
    threshold = (
        frame.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    if frame.isStreaming or threshold < 0:
        return False
    return (
        frame._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() <= threshold
    )


def _sample_hot_keys(
    frame: DataFrame, key_sets: Sequence[Sequence[str]]
) -> list[HotKeys]:
    fraction = min(1.0, SAMPLED_ROWS_PER_HOT_KEY / HOT_ROWS)
    rank_window = Window.partitionBy("key_set").orderBy(desc("count"), "key")
    top_key_counts = (
        frame.select(*sorted({name for keys in key_sets for name in keys}))
        .sample(fraction, seed=0)
        .select(posexplode(array(*map(_key_hash, key_sets))).alias("key_set", "key"))
        .groupingSets([["key_set", "key"], ["key_set"]], "key_set", "key")
        .count()
        .filter(col("count") >= HOT_ROWS * fraction)
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= MAX_SALTED_KEYS)
        .collect()
    )
    num_partitions = int(frame.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows_per_partition = (
        max((row["count"] for row in top_key_counts), default=0) / num_partitions
    )
    hot_keys_by_set: list[HotKeys] = [{} for _ in key_sets]
    for key_set_index, key_hash, count, _ in top_key_counts:
        if key_hash is not None and count >= rows_per_partition / 2:
            hot_keys_by_set[key_set_index][key_hash] = ceil(
                count / rows_per_partition * SALTS_PER_FULL_PARTITION
            )
    return hot_keys_by_set


def _add_salt(
    frame: DataFrame, keys: Sequence[str], hot: HotKeys, salt: str
) -> DataFrame:
    """Salt hot-key rows by their source partition id. All other rows get salt 0."""
    return frame.withColumn(salt, spark_partition_id() % _salt_count(keys, hot))


def _add_salt_per_row(
    frame: DataFrame, keys: Sequence[str], hot: HotKeys, salt: str
) -> DataFrame:
    """Like ``_add_salt``, but assign salts round-robin within each partition, for joins that fan out.

    Hot-key rows are first sorted by row hash so that a retried task assigns the same salts.
    """
    sorted_df = frame.sortWithinPartitions(
        when(_is_hot_key(keys, hot), xxhash64(*frame.columns))
    )
    round_robin_index = monotonically_increasing_id() % (1 << 33) + spark_partition_id()
    return sorted_df.withColumn(
        salt, (round_robin_index % _salt_count(keys, hot)).cast("int")
    )


def _replicate_hot_keys(
    frame: DataFrame, keys: Sequence[str], hot: HotKeys, salt: str
) -> DataFrame:
    """Replicate each hot-key row once per salt value."""
    return frame.withColumn(salt, explode(sequence(lit(0), _salt_count(keys, hot) - 1)))


def _salt_count(keys: Sequence[str], hot: HotKeys) -> Column:
    salt_count_by_hash = map_from_arrays(
        lit(list(hot)).cast("array<long>"), lit(list(hot.values()))
    )
    return when(_is_hot_key(keys, hot), salt_count_by_hash[_key_hash(keys)]).otherwise(
        1
    )


def _key_hash(keys: Sequence[str]) -> Column:
    """Hash the keys as strings, so both sides of a join agree even if their key types differ in width."""
    return xxhash64(*[col(key).cast("string") for key in keys])


def _is_hot_key(keys: Sequence[str], hot: HotKeys) -> Column:
    return _key_hash(keys).isin(*hot)
