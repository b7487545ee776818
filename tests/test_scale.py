"""Very frequent keys are split, and stores with repeated works merge completely."""

from dataclasses import replace

from pyspark.sql import functions as F

from feeds import frames, golden
from pubmart.operators import bridges
from pubmart.plans.load import apply_pages
from pubmart.session import new_run_dir
from pubmart.sources.warehouse import Snapshot, Warehouse, compact, table_counts, write_snapshot

SKEW = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
}


def test_citations_of_one_frequent_work_are_split(spark):
    cited = F.when(F.col("id") % 5 > 0, "W0").otherwise(F.concat(F.lit("W"), F.col("id") % 100))
    refs = spark.range(0, 40_000, 1, 8).select(
        F.concat(F.lit("W"), "id").alias("work_id"), F.lit(1).cast("long").alias("batch_id"), cited.alias("cited_work_id")
    )
    works = spark.range(100).select(F.concat(F.lit("W"), "id").alias("work_id"), F.lit(0).cast("long").alias("batch_id"))
    before = {key: spark.conf.get(key, None) for key in SKEW}
    for key, value in SKEW.items():
        spark.conf.set(key, value)
    try:
        edges = bridges.loaded_edges(refs, works.limit(0), works).distinct()
        assert len(edges.collect()) == 40_000
        assert "skew=true" in edges._jdf.queryExecution().executedPlan().toString()
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def test_stored_repeated_works_merge_in_every_bucket(spark):
    empty = Warehouse.empty(spark)
    works = [(f"W{9000 + i % 40}", f"Title {i}", 2000, i, "article") for i in range(80)]
    stored = replace(empty, fact_works=spark.createDataFrame(works, empty.fact_works.schema))
    records, _ = frames(spark, *golden())
    page = records.where("batch_id = 0")

    def counts(snapshot):
        return {r.table_name: r.row_count for r in table_counts(snapshot.warehouse).collect()}

    direct = new_run_dir(spark, "direct")
    want = counts(apply_pages(spark, direct, page, base=Snapshot(direct, 0, None, True, stored)))
    root = new_run_dir(spark, "stored")
    write_snapshot(spark, root, stored, mark=None)
    got = apply_pages(spark, root, page)
    assert counts(got) == want
    assert want["fact_works"] == got.warehouse.fact_works.select("work_id").distinct().count()

    packed = compact(spark, root)
    assert counts(packed) == want and packed.mark == got.mark
    assert all(path.startswith(f"v-{packed.version:09d}/") for paths in packed.paths.values() for path in paths)
