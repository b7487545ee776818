"""The rows that distinguish two versions of a warehouse, key by key.

Copies of a warehouse follow it by replacing the rows of the listed keys.
Versions share the folders of rows that a load did not touch, so only folders
that one of the two versions has alone are read.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pubmart import schemas
from pubmart.sources.warehouse import Snapshot


def changed_keys(old: DataFrame, new: DataFrame, keys: list[str]) -> DataFrame:
    """Keys whose rows differ, with ``change``: insert, update or delete.

    A key is unchanged only if both tables have exactly one row with it and
    these are equal, nulls included; so a repeated row that became a single
    one is an update. Both tables meet in one shuffle by key. Where the key is
    the whole row, counting the rows of each table will do.
    """
    if set(keys) == set(new.columns):
        counted = [df.select(*keys, F.lit(int(side == 0)).alias("old"), F.lit(side).alias("new")) for side, df in enumerate((old, new))]
        met = counted[0].unionByName(counted[1]).groupBy(*keys).agg(F.sum("old").alias("was"), F.sum("new").alias("now"))
        change = F.when(F.col("was") == 0, "insert").when(F.col("now") == 0, "delete").otherwise("update")
        return met.where((F.col("was") != 1) | (F.col("now") != 1)).select(*keys, change.alias("change"))
    values = F.struct(*[c for c in new.columns if c not in keys])
    sides = [df.select(*keys, values.alias("row"), F.lit(is_new).alias("is_new")) for df, is_new in ((old, False), (new, True))]
    met = sides[0].unionByName(sides[1]).groupBy(*keys).agg(
        F.collect_list(F.when(~F.col("is_new"), F.col("row"))).alias("was"),
        F.collect_list(F.when(F.col("is_new"), F.col("row"))).alias("now"),
    )
    same = (F.size("was") == 1) & (F.size("now") == 1) & F.get("was", F.lit(0)).eqNullSafe(F.get("now", F.lit(0)))
    change = F.when(F.size("was") == 0, "insert").when(F.size("now") == 0, "delete").otherwise("update")
    return met.where(~same).select(*keys, change.alias("change"))


def snapshot_changes(old: Snapshot, new: Snapshot) -> DataFrame:
    """Every changed key of the seven tables: ``table_name, row_key, change``.

    ``row_key`` is the key as text; the two parts of a bridge's key are joined
    by a comma.
    """
    parts = []
    for name, keys in schemas.PRIMARY_KEYS.items():
        changes = changed_keys(old.rows_beside(name, new), new.rows_beside(name, old), keys)
        text = F.concat_ws(",", *[F.col(k).cast("string") for k in keys])
        parts.append(changes.select(F.lit(name).alias("table_name"), text.alias("row_key"), "change"))
    return reduce(DataFrame.unionByName, parts)
