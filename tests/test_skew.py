"""Tests that salting redistributes rows across partitions without changing results."""

import pytest
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import desc, expr, row_number, spark_partition_id

from tests.comparing import assert_same_rows
from tests.settings import spark_settings
from tillroll.operators.skew import detect_hot_keys, mark_duplicates, skew_join
from tillroll.session import checkpoint_to_shared_dir


def create_keyed_df(
    spark, num_rows: int, key_sql: str, value_col: str = "left_value"
) -> DataFrame:
    return spark.range(0, num_rows, numPartitions=16).selectExpr(
        f"{key_sql} AS key", f"id % 7 AS {value_col}"
    )


def largest_task_share(df: DataFrame) -> float:
    partition_ids_df = checkpoint_to_shared_dir(df).select(
        spark_partition_id().alias("task")
    )
    sizes = [
        row_count for _, row_count in partition_ids_df.groupBy("task").count().collect()
    ]
    return max(sizes) / sum(sizes)


def collect_with_shuffle_loss(df: DataFrame) -> list:
    """Collect the final stage in two halves, deleting all shuffle files in between to simulate executor loss."""
    rdd, rows = df.rdd, []
    for offset in (0, 1):
        rows += rdd.context.runJob(
            rdd, list, list(range(offset, rdd.getNumPartitions(), 2))
        )
        rdd.cleanShuffleDependencies(blocking=True)
    return rows


@pytest.mark.usefixtures("as_if_large")
class TestOnLargeTables:
    @pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
    def test_skew_join_matches_unsalted_join(self, spark, how):
        left = create_keyed_df(
            spark,
            900,
            "CASE id % 4 WHEN 0 THEN 1 WHEN 1 THEN null WHEN 2 THEN -5 ELSE id END",
        )
        right = create_keyed_df(spark, 500, "nullif(id, 7)", "right_value")
        assert_same_rows(
            skew_join(left, right, "key", how).collect(),
            left.join(right, "key", how).collect(),
        )

    @pytest.mark.parametrize("how", ["inner", "left"])
    def test_skew_join_handles_hot_keys_on_either_or_both_sides(self, spark, how):
        left = create_keyed_df(
            spark,
            200,
            "CASE id % 4 WHEN 0 THEN 1 WHEN 1 THEN 2 WHEN 2 THEN null ELSE id END",
        )
        # Key 3 occurs in only a few right-side partitions, so most of its salt buckets are empty.
        right_key = "if(id < 50, 3, CASE id % 3 WHEN 0 THEN 2 WHEN 1 THEN null ELSE id - 49 END)"
        right = create_keyed_df(spark, 200, right_key, "right_value")
        salted_df = skew_join(left, right, "key", how, right_repeats=True)
        assert_same_rows(salted_df.collect(), left.join(right, "key", how).collect())

    def test_mark_duplicates_matches_unsalted_window(self, spark):
        df = create_keyed_df(
            spark, 900, "CASE id % 3 WHEN 0 THEN 1 WHEN 1 THEN null ELSE id % 200 END"
        )
        is_duplicate = (
            row_number().over(Window.partitionBy("key").orderBy(desc("left_value"))) > 1
        )
        marked_df = mark_duplicates(df, ["key"], [desc("left_value")])
        assert_same_rows(
            marked_df.collect(), df.withColumn("is_repeat", is_duplicate).collect()
        )

    @pytest.mark.parametrize("hot_value", ["1", "null"])
    def test_hot_key_is_split_across_partitions(self, spark, hot_value):
        facts = create_keyed_df(spark, 9_000, f"if(id % 3 = 0, {hot_value}, id)")
        key_counts = create_keyed_df(spark, 9_000, "id").groupBy("key").count()
        with spark_settings(spark, {"spark.sql.shuffle.partitions": "32"}):
            assert largest_task_share(facts.join(key_counts, "key", "left")) > 1 / 3
            assert (
                largest_task_share(skew_join(facts, key_counts, "key", "left")) < 0.12
            )
            assert (
                largest_task_share(mark_duplicates(facts, ["key"], ["left_value"]))
                < 0.12
            )

    def test_single_partition_duplicates_are_redistributed_before_join_fanout(
        self, spark
    ):
        duplicates_df = spark.range(0, 600, numPartitions=1).selectExpr(
            "1 AS key", "id % 2 AS left_value"
        )
        random_order_df = duplicates_df.sortWithinPartitions(
            expr("reflect('java.lang.Math', 'random')")
        )
        joined_df = skew_join(
            random_order_df,
            create_keyed_df(spark, 10, "1", "right_value"),
            "key",
            right_repeats=True,
        )
        assert largest_task_share(joined_df) < 0.3
        assert_same_rows(collect_with_shuffle_loss(joined_df), joined_df.collect())

    def test_recomputed_tasks_do_not_drop_or_duplicate_rows(self, spark):
        df = spark.range(0, 900, numPartitions=16).selectExpr(
            "if(id % 3 = 0, 1, id) AS key", "id"
        )
        # Row order after a shuffle is nondeterministic and can differ between task attempts.
        random_order_df = df.sortWithinPartitions(
            expr("reflect('java.lang.Math', 'random')")
        )
        key_counts = df.groupBy("key").count()
        for result in (
            skew_join(random_order_df, key_counts, "key"),
            mark_duplicates(random_order_df, ["key"], ["id"]),
        ):
            assert_same_rows(collect_with_shuffle_loss(result), result.collect())

    def test_salt_count_is_proportional_to_key_frequency(self, spark):
        df = create_keyed_df(
            spark,
            8_000,
            "CASE WHEN id % 2 = 0 THEN -1 WHEN id % 8 = 1 THEN -2 ELSE id END",
        )
        assert list(detect_hot_keys(df, ["key"]).values()) == [16, 4]

    def test_uniformly_distributed_keys_are_not_salted(self, spark):
        assert detect_hot_keys(create_keyed_df(spark, 5_000, "id % 50"), ["key"]) == {}


def test_small_tables_are_not_sampled(spark):
    assert detect_hot_keys(create_keyed_df(spark, 90_000, "1"), ["key"]) == {}


def test_skew_join_rejects_unsupported_join_type(spark):
    with pytest.raises(ValueError, match="full join"):
        skew_join(spark.range(1), spark.range(1), "id", "full")
