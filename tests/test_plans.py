"""Physical plans: JVM-only, no Cartesian products, windows always partitioned."""

import re

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from pubmart import jobs
from pubmart.plans import load as loading

BANNED = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython", "PythonUDF"]


def _plan(df):
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def _unpartitioned(plan):
    """What windows without a partition are ordered by; totals per bucket of pages may be."""
    specs = re.findall(r"windowspecdefinition\((\w+)#\w+ (?:ASC|DESC)", plan)
    return set(specs)


@pytest.fixture(scope="module")
def loaded(spark, data_root):
    records, pages = jobs.read_feed(spark, f"{data_root}/sf0.001")
    return loading.plan_load(spark, records, pages)[0]


@pytest.mark.parametrize(
    "table",
    [
        "dim_institutions",
        "dim_concepts",
        "dim_authors",
        "fact_works",
        "bridge_work_authors",
        "bridge_work_concepts",
        "bridge_work_citations",
    ],
)
def test_load_plans(loaded, table):
    plan = _plan(getattr(loaded, table))
    for word in BANNED:
        assert word not in plan, word
    assert _unpartitioned(plan) <= {"__bucket"}


def test_windows_without_partition_are_seen(spark):
    order = Window.orderBy("id")
    assert _unpartitioned(_plan(spark.range(3).withColumn("n", F.row_number().over(order)))) == {"id"}
    assert not _unpartitioned(_plan(spark.range(3).withColumn("n", F.row_number().over(order.partitionBy("id")))))


def test_cut_reaches_the_scan(spark, data_root):
    plan = _plan(jobs.cut_feed_records(spark, f"{data_root}/sf0.001"))
    assert re.search(r"PushedFilters: \[[^\]]*LessThanOrEqual\(batch_id", plan)
