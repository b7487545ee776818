"""Bucketed ordered scans against plain windows."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from pubmart.operators.ordered import exclusive_running_sum, last_non_null_before


@pytest.fixture(scope="module")
def rows():
    rnd = random.Random(7)
    out = []
    for key in ["hot"] * 3 + ["a", "b", "c"]:
        orders = rnd.sample(range(-1, 200), 60 if key == "hot" else 8)
        for o in orders:
            out.append((key, o, rnd.choice([None, None, rnd.randint(0, 5)])))
    return list({(k, o): (k, o, v) for k, o, v in out}.values())


@pytest.mark.parametrize("inclusive", [False, True])
@pytest.mark.parametrize("bucket_size", [1, 3, 17, 4096])
def test_last_non_null_before(spark, rows, inclusive, bucket_size):
    df = spark.createDataFrame(rows, "k string, o long, v int")
    w = Window.partitionBy("k").orderBy("o").rowsBetween(Window.unboundedPreceding, 0 if inclusive else -1)
    want = {(r.k, r.o): r.x for r in df.withColumn("x", F.last("v", ignorenulls=True).over(w)).collect()}
    got_df = last_non_null_before(df, ["k"], "o", "v", "x", inclusive=inclusive, bucket_size=bucket_size)
    got = {(r.k, r.o): r.x for r in got_df.collect()}
    assert got == want


@pytest.mark.parametrize("bucket_size", [1, 4, 4096])
def test_exclusive_running_sum(spark, bucket_size):
    data = [(b, (b * 7) % 5) for b in range(0, 60, 2)]
    df = spark.createDataFrame(data, "b long, n long")
    got = {r.b: r.s for r in exclusive_running_sum(df, "b", "n", "s", bucket_size=bucket_size).collect()}
    running, want = 0, {}
    for b, n in data:
        want[b] = running
        running += n
    assert got == want
