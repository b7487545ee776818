"""URL rules by a cascade of Bloom filters, exact for every url of the corpus.

A rule is a host and the beginning of a path; it covers subdomains too. For a
url, only a few keys can be rules: one per number of host labels and length
of path that occurs among the rules. All such keys of the corpus are the
universe. The first Bloom filter holds the listed keys; the second holds the
keys of the universe that the first wrongly accepts; the third holds the
listed keys that the second accepts, and so on until nothing is accepted
wrongly. Looking a key up means asking the filters in turn, and the answer is
exact for every key of the universe, without a join.

The first filter's size suits the ratio of the universe to the list, so only
about as many keys pass wrongly as are listed. All filters together take some
1.5 * log2(universe / listed) + 20 bits for each listed key, however large
the corpus.

Defined results: a null url, or one without ``://``, has an empty host and
path and fits no rule; what fits no rule is allowed; repeated rows are judged
alike; an empty table gives an empty result.
"""

from __future__ import annotations

from math import ceil, log, log2

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pubmart.llm.common import read_table
from pubmart.session import Workspace

#: (host, path, verdict)
RULES = (
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
)
#: Share of wrong answers that the second and later filters allow.
LATER_ERROR = 1 / 64


def split_url(url: Column) -> tuple[Column, Column]:
    """Lower-cased host and path."""
    pattern = r"://([^/?#]*)([^?#]*)"
    text = F.coalesce(url, F.lit(""))
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(F.regexp_extract(text, pattern, 1), upper, upper.lower()), F.regexp_extract(text, pattern, 2)


def candidate_keys(host: Column, path: Column, shapes: list[tuple[int, int]]) -> list[Column]:
    """The url's possible rule for each (labels of the host, length of the path), or null."""
    labels = F.size(F.split(host, "[.]"))
    return [
        F.when(
            (labels >= count) & (F.length(path) >= length),
            F.concat(F.substring_index(host, ".", -count), F.substring(path, 1, length)),
        )
        for count, length in shapes
    ]


class Filter:
    """A Bloom filter over a table of keys, stored as one array of 64-bit words."""

    def __init__(self, work: Workspace, keys: DataFrame, count: int, error: float, salt: int):
        self.words = ceil(max(count, 1) * max(1.0, -log(error) / log(2) ** 2) / 64)
        self.hashes, self._salt = max(1, round(-log2(error))), salt
        bits = F.explode(F.array(*[self._bit(F.col("key"), i) for i in range(self.hashes)]))
        places = keys.select(bits.alias("bit")).select(F.floor(F.col("bit") / 64).alias("id"), (F.col("bit") % 64).alias("b"))
        set_words = places.groupBy("id").agg(F.bit_or(F.expr("shiftleft(1L, cast(b as int))")).alias("w"))
        whole = work.spark.range(self.words).join(set_words, "id", "left").select("id", F.coalesce("w", F.lit(0)).alias("w"))
        ordered = F.transform(F.sort_array(F.collect_list(F.struct("id", "w"))), lambda x: x["w"])
        self._stored = work.put("filter", whole.agg(ordered.alias("words")))

    def _bit(self, key: Column, number: int) -> Column:
        return F.pmod(F.xxhash64(key, F.lit(self._salt), F.lit(number)), F.lit(64 * self.words))

    def has(self, key: Column) -> Column:
        """Whether the filter accepts a key."""
        words, answer = self._stored.scalar(), F.lit(True)
        for number in range(self.hashes):
            bit = self._bit(key, number)
            word = F.get(words, F.floor(bit / 64).cast("int"))
            answer &= F.getbit(word, (bit % 64).cast("int")) == 1
        return answer


def build_cascade(work: Workspace, universe: DataFrame) -> list[Filter]:
    """Filters that tell listed keys from all others in ``universe`` (distinct ``key``, ``listed``)."""
    sizes = {r.listed: r.n for r in universe.groupBy("listed").agg(F.count("*").alias("n")).collect()}
    listed, others = sizes.get(True, 0), sizes.get(False, 0)
    cascade: list[Filter] = []
    inside, error = universe.where("listed"), min(0.5, listed / max(others, 1))
    outside, count = universe.where("not listed"), listed
    while count:
        cascade.append(Filter(work, inside, count, error, salt=len(cascade)))
        wrong = work.put("wrong", outside.where(cascade[-1].has(F.col("key"))))
        inside, outside, count, error = wrong, inside, wrong.count(), LATER_ERROR
    return cascade


def is_listed(cascade: list[Filter], key: Column) -> Column:
    """Exact membership of a key of the universe."""
    answer = F.lit(len(cascade) % 2 == 1)
    for level in reversed(range(len(cascade))):
        answer = F.when(cascade[level].has(key), answer).otherwise(level % 2 == 1)
    return answer


def judge_urls(spark: SparkSession, pages: DataFrame, rules: DataFrame) -> DataFrame:
    """Add ``host``, ``path``, the longest fitting ``rule`` and its ``verdict`` to pages with a ``url``.

    ``rules`` has ``host``, ``path`` and ``verdict`` (allow or block), without
    repeated hosts and paths. New columns replace columns of these names.
    """
    work = Workspace(spark)
    host, path = split_url(F.col("url"))
    shape = rules.select(F.size(F.split("host", "[.]")).alias("labels"), F.length("path").alias("length"))
    shapes = [(r.labels, r.length) for r in shape.distinct().orderBy("labels", "length").collect()]
    keys = candidate_keys(host, path, shapes)
    seen = work.put("keys", pages.select(F.explode(F.array(*keys)).alias("key")).where("key is not null").distinct())

    fits = [F.lit(None).cast("struct<length:int,rule:string,verdict:string>")] * 2
    for verdict in ("allow", "block"):
        own = rules.where(F.col("verdict") == verdict).select(F.concat("host", "path").alias("key"), F.lit(True).alias("listed"))
        universe = seen.join(own, "key", "left").select("key", F.coalesce("listed", F.lit(False)).alias("listed"))
        cascade = build_cascade(work, work.put("universe", universe))
        for key in keys if cascade else []:
            found = F.struct(F.length(key).alias("length"), key.alias("rule"), F.lit(verdict).alias("verdict"))
            fits.append(F.when(key.isNotNull() & is_listed(cascade, key), found))
    best = F.greatest(*fits)
    judged = pages.withColumns({"host": host, "path": path, "_best": best})
    return judged.withColumns(
        {"rule": F.col("_best.rule"), "verdict": F.coalesce("_best.verdict", F.lit("allow"))}
    ).drop("_best")


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Host, path, rule and verdict of every stored page."""
    pages = read_table(spark, folder, "pages").select("page_id", "url")
    rules = spark.createDataFrame(list(RULES), "host string, path string, verdict string")
    return judge_urls(spark, pages, rules).select("page_id", "host", "path", "rule", "verdict")
