"""URL verdicts against a plain search for the longest rule."""

import random
import re

from pyspark.sql import functions as F

from pubmart.llm import urls
from pubmart.session import Workspace


def expected(url, rules):
    match = re.search(r"://([^/?#]*)([^?#]*)", url or "")
    host, path = match.groups() if match else ("", "")
    host = "".join(c.lower() if "A" <= c <= "Z" else c for c in host)
    fits = [(len(h + p), h + p, v) for h, p, v in rules if ("." + host).endswith("." + h) and path.startswith(p)]
    _, rule, verdict = max(fits, default=(0, None, "allow"))
    return host, path, rule, verdict


def test_job_matches_search(spark, tmp_path):
    draw = random.Random(9)
    hosts = ["example.org", "a.Example.ORG", "org", "b.com", "com", "notexample.org", "x.net", "", "example.org:80"]
    paths = ["", "/", "/es/", "/es", "/en/1", "/en/12?q=/fr/", "/fr/x", "/de/#top", "/DE/", "/en/2"]
    found = [None, "", "no scheme", "http://", "a://b://org/", "http://example.org?x=/es/", "http://É.org/es/"]
    found += [f"http{draw.choice('s ')}://{draw.choice(hosts)}{draw.choice(paths)}" for _ in range(300)]
    rows = [(i, url, "") for i, url in enumerate(found)] + [(None, found[9], None), (9, found[9], "")]
    spark.createDataFrame(rows, "page_id bigint, url string, html string").write.parquet(str(tmp_path / "pages.parquet"))
    got = [tuple(r) for r in urls.page_verdicts(spark, str(tmp_path)).collect()]
    assert sorted(got, key=str) == sorted([(i, *expected(url, urls.RULES)) for i, url, _ in rows], key=str)


def test_cascade_is_exact(spark):
    work = Workspace(spark)
    keys = spark.range(20000).select(F.concat(F.lit("k"), "id").alias("key"), (F.col("id") % 40 == 0).alias("listed"))
    keys = work.put("keys", keys)
    cascade = urls.build_cascade(work, keys)
    assert len(cascade) > 1
    assert keys.where(urls.is_listed(cascade, F.col("key")) != F.col("listed")).count() == 0


def test_empty_table(spark, tmp_path):
    spark.createDataFrame([], "page_id bigint, url string, html string").write.parquet(str(tmp_path / "pages.parquet"))
    assert urls.page_verdicts(spark, str(tmp_path)).count() == 0
