"""Secrets in every version of every file, scanned once per distinct content.

Contents are addressed by their SHA-256. A ledger, a Parquet table that grows
with every run, says which rules in which versions have scanned which content
and what they found. A run scans only contents or rule versions that the
ledger lacks, appends the outcome, and joins findings back to all paths that
hold the content. A changed rule needs a new version and then scans all
contents once more, for that rule alone.

Ledger rows are written whole, so a run that breaks off leaves either a
finished row or none, and the next run scans what is missing. Findings are
stored as the gap before each match and the match's length; positions are
running sums of these.

Defined results: a null text counts as an empty one; repeated rows get the
same findings; an empty table gives an empty result. Texts of any length are
scanned whole.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pubmart.llm.common import let, read_table, text_of
from pubmart.session import Workspace, new_run_dir


@dataclass(frozen=True)
class Rule:
    """A pattern, and how long the given group of a match must be to count."""

    kind: str
    version: int
    pattern: str
    group: int = 0
    least: int = 1

    @property
    def key(self) -> str:
        return f"{self.kind}:{self.version}"


#: Assigned passwords and tokens, access keys and long hexadecimal strings.
#: The last two bound the length in the pattern: a run of their letters is matched as a whole or not at all.
RULES = (
    Rule(
        "assign",
        1,
        r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        least=12,
    ),
    Rule("access", 1, r"AKIA[A-Z0-9]{14,}"),
    Rule("hex", 1, r"[0-9a-f]{16,}"),
)

LEDGER = "blob binary, rules array<string>, hits array<struct<rule:string,i:int,gap:int,length:int,counts:boolean>>"
_HITS = "array<struct<rule:string,i:int,gap:int,length:int,counts:boolean>>"


def _hits(text: Column, rule: Rule) -> Column:
    """All matches of one rule, in order, each with the gap since the match before it."""

    def placed(matches: Column) -> Column:
        gaps = F.split(text, rule.pattern, -1)
        values = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(rule.group))
        parts = F.arrays_zip(matches.alias("m"), F.slice(gaps, 1, F.size(matches)).alias("g"), values.alias("v"))
        return F.transform(
            parts,
            lambda x, i: F.struct(
                F.lit(rule.key).alias("rule"),
                i.alias("i"),
                F.length(x["g"]).alias("gap"),
                F.length(x["m"]).alias("length"),
                (F.length(x["v"]) >= rule.least).alias("counts"),
            ),
        ).cast(_HITS)

    matches = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0))
    return let(matches, lambda m: F.when(F.size(m) > 0, placed(m)).otherwise(F.array().cast(_HITS)))


def update_ledger(spark: SparkSession, versions: DataFrame, ledger: str, rules: tuple[Rule, ...] = RULES) -> None:
    """Scan the contents and rule versions that the ledger at path ``ledger`` lacks.

    ``versions`` has ``path``, ``text`` and ``blob`` (see :func:`addressed`).
    """
    spark.createDataFrame([], LEDGER).write.mode("ignore").parquet(ledger)
    current = F.array(*[F.lit(rule.key) for rule in rules])
    known = spark.read.schema(LEDGER).parquet(ledger)
    known = known.select("blob", F.explode("rules").alias("rule")).groupBy("blob").agg(F.collect_set("rule").alias("done"))
    blobs = versions.groupBy("blob").agg(F.min("path").alias("path")).join(known, "blob", "left")
    todo = F.array_except(current, F.coalesce("done", F.array().cast("array<string>")))
    unseen = Workspace(spark).put("unseen", blobs.select("blob", "path", todo.alias("todo")).where(F.size("todo") > 0))

    first = unseen.withColumnsRenamed({"blob": "_blob", "path": "_path"})
    same = (F.col("blob") == F.col("_blob")) & F.col("path").eqNullSafe(F.col("_path"))
    texts = versions.join(first, same).select("blob", "todo", text_of().alias("text"))
    none = F.array().cast(_HITS)
    found = [F.when(F.array_contains("todo", r.key), _hits(F.col("text"), r)).otherwise(none) for r in rules]
    rows = texts.select("blob", F.col("todo").alias("rules"), F.concat(*found).alias("hits"))
    rows.write.mode("append").parquet(ledger)


def addressed(versions: DataFrame) -> DataFrame:
    """Add ``blob``, the SHA-256 of the text."""
    return versions.withColumn("blob", F.unhex(F.sha2(text_of(), 256)))


def findings(spark: SparkSession, ledger: str, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """(``blob``, ``spans``) of all contents in which the given rules found something.

    Spans are ordered by start, then as the rules are listed; positions count
    code points and ends are exclusive. ``reach`` is where all earlier spans
    have ended, for callers that merge overlapping spans.
    """
    keys = [rule.key for rule in rules]
    hits = spark.read.schema(LEDGER).parquet(ledger).where(F.size("hits") > 0)
    hits = hits.select("blob", F.inline("hits")).where(F.col("rule").isin(keys)).dropDuplicates(["blob", "rule", "i"])
    so_far = Window.partitionBy("blob", "rule").orderBy("i")
    earlier = Window.partitionBy("blob").orderBy("start", "listed").rowsBetween(Window.unboundedPreceding, -1)
    placed = hits.withColumn("end", F.sum(F.col("gap") + F.col("length")).over(so_far)).where("counts")
    placed = placed.select(
        "blob",
        (F.col("end") - F.col("length")).alias("start"),
        F.array_position(F.array(*[F.lit(k) for k in keys]), F.col("rule")).alias("listed"),
        "end",
        F.substring_index("rule", ":", 1).alias("kind"),
    ).withColumn("reach", F.coalesce(F.max("end").over(earlier), F.lit(0)).cast("long"))
    span = F.struct("start", "listed", "end", "kind", "reach")
    return placed.groupBy("blob").agg(F.sort_array(F.collect_list(span)).alias("spans"))


def scan_secrets(
    spark: SparkSession, versions: DataFrame, ledger: str, rules: tuple[Rule, ...] = RULES
) -> DataFrame:
    """Findings of every version of every path, scanning only what the ledger lacks.

    ``versions`` has ``path`` and ``text`` and may have further columns; the
    result adds ``blob`` and ``spans``, an array of (start, listed, end, kind,
    reach) that is empty where nothing was found. They replace columns of
    these names.
    """
    own = addressed(versions.drop("blob", "spans"))
    update_ledger(spark, own.select("path", "text", "blob"), ledger, rules)
    found = Workspace(spark).put("found", findings(spark, ledger, rules))
    none = F.array().cast(found.schema["spans"].dataType)
    return own.join(found, "blob", "left").withColumn("spans", F.coalesce("spans", none))


def redact(text: Column, spans: Column, mark: str = "[secret]", block: int = 4096) -> Column:
    """The text with every stretch that spans cover replaced by ``mark``.

    The text is cut into blocks first, so that a piece is found without
    counting characters from the start of a long text.
    """

    def piece(blocks: Column, start: Column, end: Column) -> Column:
        first, last = F.floor(start / block).cast("int"), F.floor(end / block).cast("int")
        offset = (start % block + 1).cast("int")
        within = F.substring(F.get(blocks, first), offset, (end - start).cast("int"))
        head = F.substring(F.get(blocks, first), offset, F.lit(block))
        middle = F.array_join(F.slice(blocks, first + 2, F.greatest(last - first - 1, F.lit(0))), "")
        tail = F.substring(F.coalesce(F.get(blocks, last), F.lit("")), F.lit(1), (end % block).cast("int"))
        return F.when(end <= start, "").when(first == last, within).otherwise(F.concat(head, middle, tail))

    def cut(blocks: Column) -> Column:
        before = lambda s: F.concat(piece(blocks, s["reach"], s["start"]), F.when(s["start"] >= s["reach"], mark).otherwise(""))
        last = F.element_at(spans, -1)
        rest = piece(blocks, F.greatest(last["reach"], last["end"]), F.length(text).cast("long"))
        return F.concat(F.array_join(F.transform(spans, before), ""), rest)

    blocks = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{block}}}"), F.lit(0))
    return F.when(F.size(spans) == 0, text).otherwise(let(blocks, cut))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every stored document: counts per kind and all spans.

    The ledger is a new one, so all distinct texts are scanned.
    """
    versions = read_table(spark, folder, "documents").select(F.col("doc_id").alias("path"), "text")
    scanned = scan_secrets(spark, versions, f"{new_run_dir(spark, 'secrets')}/ledger")
    spans = F.array_join(F.transform("spans", lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    return scanned.select(
        F.col("path").alias("doc_id"),
        *[count(rule.kind).alias(f"n_{rule.kind}") for rule in RULES],
        F.sha2(spans, 256).alias("base_sha256"),
        spans.alias("spans"),
    )
