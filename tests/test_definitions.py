"""Tests that every job with a reference SQL definition returns exactly the same result as that SQL."""

from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame

from tests.comparing import assert_matches_reference_sql
from tests.watching import recorded_plans, find_unscalable_nodes
from tillroll.operators import finance
from tillroll.plans.catalog import JOBS, job_options
from tillroll.plans.definitions import has_sql_definition
from tillroll.session import checkpoint_to_shared_dir

JOBS_WITH_SQL_DEFINITION = [name for name in JOBS if has_sql_definition(name)]


@pytest.fixture(scope="module", params=JOBS_WITH_SQL_DEFINITION)
def check(
    spark, request, sample_shop, blank_shop, empty_shop
) -> Iterator[Callable[[str], None]]:
    """Run a job on three datasets and yield a function that checks one result against the reference SQL.

    The runs are concurrent to use idle cores, unless they share a catalog namespace.
    """
    job = JOBS[request.param]
    shop_dirs = (sample_shop, blank_shop, empty_shop)

    def run_job(shop_dir: str) -> DataFrame:
        return checkpoint_to_shared_dir(job(spark, shop_dir))

    with ThreadPoolExecutor(
        1 if "namespace" in job_options(job) else len(shop_dirs)
    ) as pool:
        futures = {
            shop_dir: pool.submit(inheritable_thread_target(spark)(run_job), shop_dir)
            for shop_dir in shop_dirs
        }
        yield lambda shop_dir: assert_matches_reference_sql(
            futures[shop_dir].result(), shop_dir, request.param
        )


@pytest.mark.usefixtures("as_if_large")
def test_plan_check_detects_cross_join_upstream_of_materialized_table(
    spark, worked_shop, monkeypatch
):
    monkeypatch.setattr(
        finance,
        "skew_join",
        lambda left, right, key, **_: left.crossJoin(right.drop(key)),
    )
    with recorded_plans() as plans:
        JOBS["finance_mart"](spark, worked_shop)
    assert find_unscalable_nodes(plans) == ["CartesianProduct"]
