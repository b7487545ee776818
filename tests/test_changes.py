"""Changes between warehouse versions, and repairs of broken warehouses."""

import datetime as dt
from collections import defaultdict

import pytest

from pubmart import jobs, schemas
from pubmart.operators.repair import repair_warehouse
from pubmart.plans import quality
from pubmart.plans.changes import changed_keys
from pubmart.plans import load as loading
from pubmart.sources.warehouse import Snapshot, Warehouse
from tables import multiset

D = [dt.date(2019 + i, 1, 1) for i in range(4)]


def by_key(name, df):
    rows = defaultdict(list)
    for r in df.collect():
        rows[",".join(str(r[k]) for k in schemas.PRIMARY_KEYS[name])].append(tuple(r[c] for c in df.columns))
    return {k: sorted(v, key=str) for k, v in rows.items()}


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_changes_lead_from_old_to_new(spark, data_root, tmp_path, sf):
    folder = f"{data_root}/{sf}"
    listed = defaultdict(dict)
    for r in jobs.load_changes(spark, folder).collect():
        assert r.row_key not in listed[r.table_name]
        listed[r.table_name][r.row_key] = r.change
    old = jobs.read_snapshot(spark, folder)
    records, pages = jobs.read_feed(spark, folder)
    base = Snapshot(str(tmp_path), 0, None, True, old)
    new = loading.apply_pages(spark, str(tmp_path), loading.slice_feed(records, pages, target=None).records, base=base)
    for name in schemas.TABLE_NAMES:
        was, now = (by_key(name, wh.tables()[name]) for wh in (old, new.warehouse))
        want = {k: "update" if k in was else "insert" for k in now if was.get(k) != now[k] or len(now[k]) != 1}
        assert listed[name] == want, name
        assert {k: now[k] if k in want else was[k] for k in was.keys() | want} == now, name


def test_nulls_and_deletes(spark):
    old = spark.createDataFrame([(1, None), (2, "a"), (3, "b"), (4, "c"), (4, "c"), (5, None)], "k int, v string")
    new = spark.createDataFrame([(1, None), (2, "b"), (4, "c"), (5, "x"), (6, None)], "k int, v string")
    got = {r.k: r.change for r in changed_keys(old, new, ["k"]).collect()}
    assert got == {2: "update", 3: "delete", 4: "update", 5: "update", 6: "insert"}


def test_rows_that_are_only_a_key_are_counted(spark):
    old = spark.createDataFrame([(1, "a"), (2, "a"), (2, "a"), (3, "a"), (4, "a")], "k int, l string")
    new = spark.createDataFrame([(1, "a"), (2, "a"), (4, "a"), (4, "a"), (5, "a")], "k int, l string")
    changes = changed_keys(old, new, ["k", "l"])
    assert {r.k: r.change for r in changes.collect()} == {2: "update", 3: "delete", 4: "update", 5: "insert"}
    assert "collect_list" not in changes._jdf.queryExecution().optimizedPlan().toString()


def broken(spark):
    rows = {
        "dim_institutions": [("I1", "n", None, "USA", None), ("I2", None, None, "", None), ("I3", None, None, None, None)],
        "dim_concepts": [("C1", "c", 0)],
        "dim_authors": [
            (1, "A1", "a", "I1", D[0], None, True),
            (2, "A1", "a", "I9", D[1], D[2], False),
            (3, "A1", "a", None, D[2], None, True),
            (4, "A2", "b", "I2", D[0], None, True),
        ],
        "fact_works": [("W1", "x", 1, None, None), ("W1", "y", 2, 0, None), ("W2", "", 1, 9, None), ("W3", "z", 1, None, None)],
        "bridge_work_authors": [("W1", 1), ("W1", 1), ("W2", 1), ("W3", 9)],
        "bridge_work_concepts": [("W1", "C1"), ("W1", "C2")],
        "bridge_work_citations": [("W1", "W3"), ("W3", "W2"), ("W1", "W1")],
    }
    return Warehouse.from_tables({n: spark.createDataFrame(rows[n], s) for n, s in schemas.WAREHOUSE.items()})


def test_repairs(spark):
    fixed, changed = repair_warehouse(broken(spark))
    assert {r.table_name: r.rows_changed for r in changed.collect()} == {"dim_institutions": 2, "dim_authors": 2, "fact_works": 1}
    got = {name: sorted((tuple(r) for r in df.collect()), key=str) for name, df in fixed.tables().items()}
    assert [r[3] for r in got["dim_institutions"]] == ["US", None, None]
    assert got["dim_authors"][0] == (1, "A1", "a", "I1", D[0], D[1], False)
    assert [(r[3], r[6]) for r in got["dim_authors"][1:]] == [(None, False), (None, True), ("I2", True)]
    assert got["fact_works"] == [("W1", "y", 2, 0, None), ("W3", "z", 1, 0, None)]
    assert got["bridge_work_authors"] == [("W1", 1)] and got["bridge_work_concepts"] == [("W1", "C1")]
    assert got["bridge_work_citations"] == [("W1", "W1"), ("W1", "W3")]


def test_second_repair_changes_nothing(spark, data_root):
    for wh in (broken(spark), jobs.read_snapshot(spark, f"{data_root}/odd")):
        once, _ = repair_warehouse(wh)
        audit = quality.check_constraints(once).where("rule <> 'max_length'")
        assert audit.where("violations > 0").count() == 0 and quality.check_single_current(once.dim_authors).count() == 0
        twice, changed = repair_warehouse(once)
        assert {r.rows_changed for r in changed.collect()} == {0}
        for name, df in once.tables().items():
            assert multiset(twice.tables()[name].collect()) == multiset(df.collect()), name
