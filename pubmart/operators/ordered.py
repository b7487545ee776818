"""Order-dependent scans that stay parallel when one key is very frequent.

The load needs, per author, the previous mention, the next version and the
latest key, and per feed the running total of page sizes. A plain window
partitioned by author puts every mention of a very frequent author into one
task. These helpers split each key's ordered rows into buckets of a bounded
number of order values, scan inside each bucket in parallel, and carry the
bucket summaries across with a second, much smaller window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Number of consecutive order values (pages) that one bucket holds.
DEFAULT_BUCKET_SIZE = 4096


def _bucket(order: Column, bucket_size: int) -> Column:
    return F.floor(order / F.lit(bucket_size)).cast("long")


def last_non_null_before(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    value: str,
    out: str,
    *,
    inclusive: bool = False,
    bucket_size: int = DEFAULT_BUCKET_SIZE,
) -> DataFrame:
    """Add ``out``: the last non-null ``value`` among rows of the same ``keys``
    whose ``order`` is smaller (or equal, with ``inclusive``) than this row's.

    ``order`` must be unique within each key. To carry a value that may itself
    be null (for example a missing institution), wrap it in a struct first:
    a struct holding a null is not null.
    """
    keys = list(keys)
    upper = Window.currentRow if inclusive else -1
    tmp = "__bucket"
    framed = df.withColumn(tmp, _bucket(F.col(order), bucket_size))
    inner_w = (
        Window.partitionBy(*keys, tmp)
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, upper)
    )
    within = framed.withColumn(out, F.last(value, ignorenulls=True).over(inner_w))
    summary = framed.groupBy(*keys, tmp).agg(
        F.max_by(F.col(value), F.when(F.col(value).isNotNull(), F.col(order))).alias(
            "__bucket_last"
        )
    )
    carry_w = (
        Window.partitionBy(*keys).orderBy(tmp).rowsBetween(Window.unboundedPreceding, -1)
    )
    carried = summary.select(
        *keys,
        tmp,
        F.last("__bucket_last", ignorenulls=True).over(carry_w).alias("__carried"),
    )
    return (
        within.join(carried, [*keys, tmp], "left")
        .withColumn(out, F.coalesce(F.col(out), F.col("__carried")))
        .drop(tmp, "__carried")
    )


def exclusive_running_sum(
    df: DataFrame,
    order: str,
    value: str,
    out: str,
    *,
    bucket_size: int = DEFAULT_BUCKET_SIZE,
) -> DataFrame:
    """Add ``out``: the sum of ``value`` over all rows with a smaller ``order``.

    ``df`` holds one row per distinct ``order`` (for example one per page).
    Only the per-bucket totals pass through a single-partition window, so the
    cost of the global part grows with the number of buckets, not of rows.
    """
    tmp = "__bucket"
    framed = df.withColumn(tmp, _bucket(F.col(order), bucket_size))
    totals = framed.groupBy(tmp).agg(F.sum(value).alias("__bucket_total"))
    offsets = totals.select(
        tmp,
        F.coalesce(
            F.sum("__bucket_total").over(
                Window.orderBy(tmp).rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ).alias("__offset"),
    )
    inner_w = (
        Window.partitionBy(tmp).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    )
    within = framed.withColumn(
        "__inner", F.coalesce(F.sum(value).over(inner_w), F.lit(0))
    )
    return (
        within.join(offsets, tmp, "left")
        .withColumn(out, (F.col("__offset") + F.col("__inner")).cast("long"))
        .drop(tmp, "__offset", "__inner")
    )
