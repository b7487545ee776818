"""Integrity checks of a warehouse, each a lazy DataFrame.

The checks read only the tables; a report is evaluated by one action. The
statuses are ``pass``, ``warn`` (a target shortfall, never a failure) and
``fail``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pubmart import schemas
from pubmart.sources.feed import DEFAULT_TARGET
from pubmart.sources.warehouse import Warehouse, table_counts


def _status(ok) -> F.Column:
    return F.when(ok, F.lit("pass")).otherwise(F.lit("fail"))


def check_non_empty(wh: Warehouse) -> DataFrame:
    """Each table's row count and ``pass`` if it has rows."""
    return table_counts(wh).withColumn("status", _status(F.col("row_count") > 0))


def check_target(works: DataFrame, target: int = DEFAULT_TARGET) -> DataFrame:
    """Number of works against the target; a shortfall only warns."""
    return works.agg(F.count(F.lit(1)).alias("observed")).select(
        F.lit(target).cast("long").alias("target"),
        "observed",
        F.when(F.col("observed") >= target, F.lit("pass")).otherwise(F.lit("warn")).alias("status"),
    )


def check_single_current(authors: DataFrame) -> DataFrame:
    """Authors with more than one current version; none having one is fine."""
    return (
        authors.filter(F.col("is_current"))
        .groupBy("author_id")
        .agg(F.count(F.lit(1)).alias("current_count"))
        .filter(F.col("current_count") > 1)
    )


def _orphans(child: DataFrame, column: str, parent: DataFrame, parent_key: str) -> DataFrame:
    """Number of child rows whose non-null key the parent lacks, counted per key before the join."""
    keys = parent.select(F.col(parent_key).alias(column)).distinct()
    counted = child.filter(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("n"))
    missing = counted.join(keys, column, "left_anti")
    return missing.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("violations"))


def check_institution_fk(authors: DataFrame, institutions: DataFrame) -> DataFrame:
    """Number of author versions whose non-null institution does not exist."""
    return _orphans(authors, "institution_id", institutions, "institution_id")


# String columns audited for length, with their declared maximum.
MAX_LENGTHS = [
    ("dim_institutions", "institution_id", 255),
    ("dim_institutions", "ror", 255),
    ("dim_institutions", "country_code", 2),
    ("dim_institutions", "type", 255),
    ("dim_authors", "author_id", 255),
    ("dim_authors", "institution_id", 255),
    ("dim_concepts", "concept_id", 255),
    ("fact_works", "work_id", 255),
    ("fact_works", "type", 255),
    ("bridge_work_authors", "work_id", 255),
    ("bridge_work_concepts", "work_id", 255),
    ("bridge_work_concepts", "concept_id", 255),
    ("bridge_work_citations", "citing_work_id", 255),
    ("bridge_work_citations", "cited_work_id", 255),
]

# Required columns.
NOT_NULL = [
    ("dim_authors", "author_id"),
    ("dim_authors", "start_date"),
    ("dim_authors", "is_current"),
    ("fact_works", "title"),
    ("fact_works", "cited_by_count"),
]

# References: (child table, column, parent table, parent key).
FOREIGN_KEYS = [
    ("dim_authors", "institution_id", "dim_institutions", "institution_id"),
    ("bridge_work_authors", "work_id", "fact_works", "work_id"),
    ("bridge_work_authors", "author_key", "dim_authors", "author_key"),
    ("bridge_work_concepts", "work_id", "fact_works", "work_id"),
    ("bridge_work_concepts", "concept_id", "dim_concepts", "concept_id"),
    ("bridge_work_citations", "citing_work_id", "fact_works", "work_id"),
    ("bridge_work_citations", "cited_work_id", "fact_works", "work_id"),
]


def _rule(table: str, rule: str, column: str, violations: DataFrame) -> DataFrame:
    return violations.select(
        F.lit(table).alias("table_name"),
        F.lit(rule).alias("rule"),
        F.lit(column).alias("column_name"),
        F.col("violations").cast("long").alias("violations"),
    )


def check_constraints(wh: Warehouse) -> DataFrame:
    """One row per declared rule with its number of violations.

    ``primary_key``: rows minus distinct keys without a null part;
    ``not_null``: null count; ``max_length``: longer values, in characters;
    ``foreign_key``: non-null values absent from the referenced key.
    Each table is read once for its key, null and length rules (one
    aggregate, unpivoted in the same plan), and once per reference.
    """
    tables = wh.tables()
    parts = []
    for table, key in schemas.PRIMARY_KEYS.items():
        rules = [("primary_key", ",".join(key), F.count(F.lit(1)) - F.count_distinct(*[F.col(c) for c in key]))]
        rules += [("not_null", c, F.count_if(F.col(c).isNull())) for t, c in NOT_NULL if t == table]
        rules += [("max_length", c, F.count_if(F.length(c) > n)) for t, c, n in MAX_LENGTHS if t == table]
        counted = tables[table].agg(*[expr.alias(f"v{i}") for i, (_, _, expr) in enumerate(rules)])
        unpivot = F.array(
            *[
                F.struct(
                    F.lit(table).alias("table_name"),
                    F.lit(rule).alias("rule"),
                    F.lit(column).alias("column_name"),
                    F.col(f"v{i}").cast("long").alias("violations"),
                )
                for i, (rule, column, _) in enumerate(rules)
            ]
        )
        parts.append(counted.select(F.explode(unpivot).alias("r")).select("r.*"))
    for child, column, parent, key in FOREIGN_KEYS:
        parts.append(
            _rule(
                child,
                "foreign_key",
                column,
                _orphans(tables[child], column, tables[parent], key),
            )
        )
    return reduce(DataFrame.unionByName, parts)


def verify_warehouse(wh: Warehouse, target: int = DEFAULT_TARGET) -> DataFrame:
    """All checks as ``(check_name, observed, status)`` plus an ``overall`` row.

    ``overall`` observes the number of failed checks and passes only when
    none fails; warnings never fail.
    """
    non_empty = check_non_empty(wh).select(
        F.concat(F.lit("non_empty_"), F.col("table_name")).alias("check_name"),
        F.col("row_count").alias("observed"),
        "status",
    )
    target_row = check_target(wh.fact_works, target).select(F.lit("target").alias("check_name"), "observed", "status")
    single = check_single_current(wh.dim_authors).agg(F.count(F.lit(1)).alias("observed")).select(
        F.lit("single_current").alias("check_name"), "observed", _status(F.col("observed") == 0).alias("status")
    )
    fk = check_institution_fk(wh.dim_authors, wh.dim_institutions).select(
        F.lit("institution_fk").alias("check_name"),
        F.col("violations").alias("observed"),
        _status(F.col("violations") == 0).alias("status"),
    )
    checks = non_empty.unionByName(target_row).unionByName(single).unionByName(fk)
    overall = checks.agg(F.count_if(F.col("status") == "fail").alias("observed")).select(
        F.lit("overall").alias("check_name"), "observed", _status(F.col("observed") == 0).alias("status")
    )
    return checks.unionByName(overall).select(
        "check_name", F.col("observed").cast("long").alias("observed"), "status"
    )


# ---------------------------------------------------------------- reference SQL
# Portable SQL over the stored warehouse (wh_* tables).

CHECK_NON_EMPTY_SQL = """
SELECT table_name, row_count, CASE WHEN row_count > 0 THEN 'pass' ELSE 'fail' END AS status FROM (
  SELECT 'fact_works' AS table_name, COUNT(*) AS row_count FROM wh_works
  UNION ALL SELECT 'dim_authors', COUNT(*) FROM wh_authors
  UNION ALL SELECT 'dim_institutions', COUNT(*) FROM wh_institutions
  UNION ALL SELECT 'dim_concepts', COUNT(*) FROM wh_concepts
  UNION ALL SELECT 'bridge_work_authors', COUNT(*) FROM wh_work_authors
  UNION ALL SELECT 'bridge_work_concepts', COUNT(*) FROM wh_work_concepts
  UNION ALL SELECT 'bridge_work_citations', COUNT(*) FROM wh_citations
) t
"""

CHECK_TARGET_SQL = """
SELECT CAST(500000 AS BIGINT) AS target, COUNT(*) AS observed,
       CASE WHEN COUNT(*) >= 500000 THEN 'pass' ELSE 'warn' END AS status
FROM wh_works
"""
