"""Which pages a resumed load or a stream step may apply."""

import pytest

from pubmart.plans.load import FeedGapError, check_consecutive


def _pages(spark, rows):
    return spark.createDataFrame(rows, "batch_id long, next_cursor string, result_count int")


def test_check_consecutive(spark):
    df = spark.createDataFrame([(b,) for b in (1, 1, 2, 3)], "batch_id long")
    assert check_consecutive(df, 0) == (1, 3)
    with pytest.raises(FeedGapError):
        check_consecutive(df, None)
    with pytest.raises(FeedGapError):
        check_consecutive(df.filter("batch_id != 2"), 0)
    assert check_consecutive(df.limit(0), 5) == (None, None)
