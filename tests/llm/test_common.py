"""Helpers that the corpus operators share."""

from pyspark.sql import functions as F

from pubmart.llm.common import mark_rows
from pubmart.session import Workspace


def test_marks_exactly_the_listed_rows(spark):
    edges = [0, 1, 2, 7, 8, 9, 32767, 32768, 32769, 65536, (1 << 33) - 1, 1 << 33, (1 << 33) + 1, (5 << 33) + 40000]
    rows = spark.createDataFrame([(i,) for i in edges], "row_id bigint").withColumn("row", F.struct("row_id"))
    for listed in (edges[::2], edges[1::2], [], edges):
        ids = spark.createDataFrame([(i,) for i in listed + listed[:2]], "row_id bigint")
        marked = mark_rows(Workspace(spark), rows, ids)
        assert marked.columns == ["row_id", "row", "marked"]
        assert {r.row_id for r in marked.collect() if r.marked} == set(listed)
        assert marked.count() == len(edges)
