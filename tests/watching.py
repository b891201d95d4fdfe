"""Helpers for capturing and inspecting the physical plans that a job executes."""

import re
from collections.abc import Iterator
from contextlib import contextmanager

import pytest
from pyspark.sql.classic.dataframe import DataFrame

# Physical plan nodes that do not scale to large inputs.
UNSCALABLE_NODES = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "EvalPython",
    "InPandas",
)


@contextmanager
def recorded_plans() -> Iterator[list[str]]:
    """Record the physical plan of every DataFrame collected, checkpointed or written in this context."""
    plans = []

    def with_plan_recording(action):
        def wrapper(df: DataFrame, *args, **kwargs):
            plans.append(df._jdf.queryExecution().sparkPlan().toString())
            return action(df, *args, **kwargs)

        return wrapper

    with pytest.MonkeyPatch.context() as patch:
        for name in ("collect", "count", "isEmpty", "checkpoint", "toArrow"):
            patch.setattr(
                DataFrame, name, with_plan_recording(getattr(DataFrame, name))
            )
        patch.setattr(
            DataFrame, "write", property(with_plan_recording(DataFrame.write.fget))
        )
        yield plans


def find_unscalable_nodes(plans: list[str]) -> list[str]:
    return [node for node in UNSCALABLE_NODES if any(node in plan for plan in plans)]


def max_fixed_shuffle_partitions(plans: list[str], key: str) -> int:
    """Return the largest partition count among shuffles that AQE cannot coalesce.

    Only shuffles whose first hash partitioning column is ``key`` are considered.
    """
    shuffle_pattern = (
        rf"Exchange hashpartitioning\({key}#.*, (\d+)\), REPARTITION_BY_NUM"
    )
    return max(
        (int(count) for plan in plans for count in re.findall(shuffle_pattern, plan)),
        default=0,
    )
