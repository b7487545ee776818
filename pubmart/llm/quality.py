"""Quality rules whose limits follow the corpus instead of fixed cut-offs.

A document is measured with built-in functions only. Two fixed rules drop
what is hardly text at all (too few words, or mostly repeated passages). The
other limits are learned: every language and source gets a quantile sketch of
each measure, and a document is rejected when it lies far outside the usual
range of its own group. Sketches merge, so partitions are summarised before
the shuffle, and the fewer documents a group has, the more its limits lean on
those of its language and of the corpus. Repeated passages have the fixed limit
only: below it, good documents repeat themselves as often as bad ones.

Defined results: a null text counts as an empty one (no words, so it fails);
null languages and sources form groups of their own; repeated rows are judged
alike, each on its own; an empty table gives an empty result. Texts of any
length are measured whole. Further columns are carried along, whatever their
names; only the measures and verdicts replace columns of their own names.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pubmart.llm.common import WORD, let, read_table, text_of
from pubmart.session import Workspace

WINDOW = 8
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
#: The columns that judging adds.
RESULTS = (
    "n_symbols", "n_words", "word_chars", "n_lines", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
)


@dataclass(frozen=True)
class Measure:
    """A share or mean of a document, and the least spread its limits assume.

    ``slack`` keeps groups whose documents are all alike from rejecting tiny
    differences; ``both`` also rejects values far below the usual range.
    """

    name: str
    value: Column
    slack: float
    both: bool = False


def _measures() -> list[Measure]:
    words = F.greatest(F.col("n_words"), F.lit(1))
    return [
        Measure("word_length", F.col("word_chars") / words, 1.0, both=True),
        Measure("symbol_share", F.col("n_symbols") / F.greatest(F.col("word_chars"), F.lit(1)), 0.02),
        Measure("dup_line_share", F.col("n_dup_lines") / F.greatest(F.col("n_lines"), F.lit(1)), 0.1),
    ]


def repeated_words(words: Column, window: int = WINDOW) -> Column:
    """How many words lie in a passage of ``window`` words that occurs twice or more.

    Windows are compared by 64-bit hashes. Most texts repeat nothing, which a
    hash set shows at once; only the others sort their windows.
    """

    def covered(hashes: Column) -> Column:
        placed = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def twice(items: Column) -> Column:
            same = lambda x, i: F.coalesce(F.get(items, i)["h"] == x["h"], F.lit(False))
            return F.filter(items, lambda x, i: same(x, i - 1) | same(x, i + 1))

        starts = F.sort_array(F.transform(let(placed, twice), lambda x: x["i"]))
        zero = F.struct(F.lit(0).alias("end"), F.lit(0).alias("total"))
        step = lambda acc, i: F.struct(
            (i + window).alias("end"), (acc["total"] + i + window - F.greatest(acc["end"], i)).alias("total")
        )
        return F.aggregate(starts, zero, step, lambda acc: acc["total"])

    def windows(hashed: Column) -> Column:
        parts = lambda i: F.xxhash64(*[F.get(hashed, i + k) for k in range(window)])
        return F.transform(F.sequence(F.lit(0), F.size(hashed) - window), parts)

    found = let(
        let(F.transform(words, lambda w: F.xxhash64(w)), windows),
        lambda h: F.when(F.size(F.array_distinct(h)) < F.size(h), covered(h)).otherwise(0),
    )
    return F.when(F.size(words) > window, found).otherwise(0)


def measure(documents: DataFrame) -> DataFrame:
    """Add the counts that the rules use; computed from ``text`` without a shuffle."""
    text = text_of()
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
    counted = documents.withColumns(
        {
            "_words": F.regexp_extract_all(text, F.lit(WORD), F.lit(0)),
            "n_symbols": F.length(F.regexp_replace(text, r"[^#*$%&|<>]+", "")).cast("long"),
            "_lines": let(lines, lambda x: F.struct(F.size(x).alias("n"), F.size(F.array_distinct(x)).alias("kinds"))),
        }
    )
    return counted.withColumns(
        {
            "n_words": F.size("_words").cast("long"),
            "word_chars": F.length(F.array_join("_words", "")).cast("long"),
            "n_lines": F.col("_lines.n").cast("long"),
            "n_dup_lines": (F.col("_lines.n") - F.col("_lines.kinds")).cast("long"),
            "n_repeat_words": repeated_words(F.col("_words")).cast("long"),
        }
    ).drop("_words", "_lines")


def failed(n_words: Column, n_repeat_words: Column) -> Column:
    """The fixed rules: hardly any words, or mostly repeated passages."""
    return (n_words < MIN_WORDS) | (100 * n_repeat_words > MAX_REPEAT_PERCENT * n_words)


def limits(measured: DataFrame, min_documents: int = 200, spread: float = 4.0, k: int = 400) -> DataFrame:
    """The accepted range of every measure, per language and source.

    The range reaches ``spread`` times the distance from the median to the
    quartile (at least the measure's slack) to either side of the median.
    The quantiles of a group under ``min_documents`` are a mean of its own,
    weighted by its share of that number, and those of its language, which
    lean on the whole corpus in the same way.
    Documents that fail the fixed rules do not count towards the quantiles.
    """
    sound = measured.where(~failed(F.col("n_words"), F.col("n_repeat_words")))
    shares = _measures()
    groups = sound.groupBy("lang", "source").agg(
        F.count("*").alias("n"),
        *[F.kll_sketch_agg_double(m.value.cast("double"), F.lit(k)).alias(m.name) for m in shares],
    )
    whole = groups.agg(*[F.kll_merge_agg_double(m.name, F.lit(k)).alias(m.name) for m in shares])
    at = lambda sketch, q: F.kll_sketch_get_quantile_double(sketch, F.lit(q))
    language = Window.partitionBy("lang")
    groups = groups.withColumns(
        {"_n": F.sum("n").over(language)}
        | {f"_{m.name}": F.kll_merge_agg_double(m.name, F.lit(k)).over(language) for m in shares}
    )

    def blend(name: str, q: float) -> Column:
        value = at(whole.select(name).scalar(), q)
        for n, sketch in (("_n", f"_{name}"), ("n", name)):
            weight = F.least(F.col(n) / min_documents, F.lit(1.0))
            value = weight * at(F.col(sketch), q) + (1 - weight) * value
        return value

    out = [F.col("lang"), F.col("source")]
    for m in shares:
        low, middle, high = blend(m.name, 0.25), blend(m.name, 0.5), blend(m.name, 0.75)
        out.append((middle + spread * F.greatest(high - middle, F.lit(m.slack))).alias(f"{m.name}_max"))
        if m.both:
            out.append((middle - spread * F.greatest(middle - low, F.lit(m.slack))).alias(f"{m.name}_min"))
    return groups.select(*out)


def judge(measured: DataFrame, ranges: DataFrame) -> DataFrame:
    """Add ``base_failed`` and ``kept`` to measured documents."""
    fits = F.lit(True)
    for m in _measures():
        fits &= F.coalesce(m.value <= F.col(f"{m.name}_max"), F.lit(True))
        if m.both:
            fits &= F.coalesce(m.value >= F.col(f"{m.name}_min"), F.lit(True))
    own = ranges.withColumnsRenamed({"lang": "_lang", "source": "_source"})
    same = F.col("lang").eqNullSafe(F.col("_lang")) & F.col("source").eqNullSafe(F.col("_source"))
    bad = failed(F.col("n_words"), F.col("n_repeat_words"))
    return (
        measured.join(own, same, "left")
        .withColumns({"base_failed": bad, "kept": ~bad & fits})
        .select(*measured.columns, "base_failed", "kept")
    )


def quality_rules(spark: SparkSession, documents: DataFrame) -> DataFrame:
    """Judge every document.

    ``documents`` has ``text``, ``lang``, ``source`` and any columns to carry
    along; the result has all of them but the text, the measures,
    ``base_failed`` and ``kept``. Measures are written once to the shared
    folder, since both the sketches and the verdicts read them.
    """
    carried = [name for name in documents.columns if name not in {"text", "lang", "source", *RESULTS}]
    rows = documents.select("text", "lang", "source", (F.struct(*carried) if carried else F.lit(0)).alias("row"))
    measured = Workspace(spark).put("measures", measure(rows).drop("text"))
    ranges = Workspace(spark).put("limits", limits(measured))
    return judge(measured, ranges).select("lang", "source", *[F.col("row").getField(c).alias(c) for c in carried], *RESULTS)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict of every stored document."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text", "lang", "source")
    columns = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    return quality_rules(spark, documents).select("doc_id", *columns)
