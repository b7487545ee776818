"""A hidden Markov language model, trained on and scoring whole corpora.

Frequent words are symbols of their own; all others share one symbol, and a
text's end is a symbol too. Training repeats one pass over all training texts
(Baum-Welch): every task counts, for its share of the texts, how often the
current model expects each state to emit each symbol and to follow each other
state, and Spark sums these counts. Texts are never cut for that. Scoring runs the scaled forward recursion
over each whole text, which gives its exact likelihood under the model. A
rare word's share of the common symbol follows its count in training.

Counts of the most frequent words travel to all tasks, a bounded table. Other
words meet their counts in a join; none of them is frequent enough to burden
one task.

Defined results: a null text counts as an empty one and consists of its end
alone; a null id is learned from; repeated rows count and are scored each; if
nothing is learned from, the score is that of one unknown symbol per token;
an empty table gives an empty result.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pubmart.llm.common import read_table
from pubmart.session import Workspace

#: Words whose counts are sent to all tasks, and those that are symbols of the model.
FREQUENT = 1 << 18
SYMBOLS = 1 << 14
STATES = 8
PASSES = 5
#: Tokens of the texts that training works on at once; a longer text is worked on alone.
TOKENS = 1 << 19
#: Added to every count, for words never seen.
PRIOR = 0.5
#: Stands for the end of a text; no word contains white space.
END = b"\n"


def _tokens(text: bytes | None) -> list[bytes]:
    return [*(text or b"").lower().split(), END]


def word_counts(documents: DataFrame) -> DataFrame:
    """(``word``, ``n``) over the lower-cased words and ends of all given texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: Counter[bytes] = Counter()
            for text in batch.column("text").cast(pa.binary()):
                found.update(_tokens(text.as_py()))
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.binary()), pa.array(found.values(), pa.int64())], ["word", "n"])

    return documents.select("text").mapInArrow(run, "word binary, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


def frequent_words(counts: DataFrame, most: int) -> DataFrame:
    """The words above a count that at most ``most`` words reach; the end of texts always counts as one."""
    sizes = counts.groupBy(F.floor(F.log2("n")).alias("size")).agg(F.count("*").alias("words"))
    reached = sizes.withColumn("words", F.sum("words").over(Window.orderBy(F.desc("size")))).where(F.col("words") < most)
    least = reached.agg(F.min("size")).first()[0]
    enough = F.lit(False) if least is None else F.col("n") >= 2**least
    return counts.where(enough | (F.col("word") == END))


@dataclass
class Model:
    """Start, transition and emission probabilities of the states."""

    start: np.ndarray
    moves: np.ndarray
    emits: np.ndarray

    @staticmethod
    def initial(shares: np.ndarray, states: int, seed: int = 0) -> Model:
        """States that each prefer symbols at random, and tend to last."""
        draw = np.random.default_rng(seed)
        emits = shares[:, None] * np.exp(draw.normal(0, 0.7, (len(shares), states)))
        moves = np.full((states, states), 0.1 / states) + 0.9 * np.eye(states)
        return Model(np.full(states, 1 / states), moves, emits / emits.sum(0))

    def updated(self, shares: np.ndarray, start: np.ndarray, moves: np.ndarray, emits: np.ndarray) -> Model:
        """The model after a pass, from expected counts; a few imagined tokens keep every symbol possible."""
        emits, moves, start = emits + 100 * shares[:, None], moves + 1 / len(moves), start + 1
        return Model(start / start.sum(), moves / moves.sum(1, keepdims=True), emits / emits.sum(0))

    def expected(self, texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Expected starts, moves and emissions over whole texts.

        All texts advance together. Their tokens stand in order of time, the
        longest text first, so at every step those that go on are in front.
        """
        lengths = np.sort([len(text) for text in texts])[::-1]
        longest, states = int(lengths[0]), len(self.start)
        going = np.searchsorted(-lengths, -np.arange(longest), side="left").tolist()
        starts = np.cumsum([0, *going])
        seen = np.empty(starts[-1], np.int64)
        for place, text in enumerate(sorted(texts, key=len, reverse=True)):
            seen[starts[: len(text)] + place] = text
        edges = starts.tolist()
        forward = self.emits[seen]
        scale = np.empty((len(seen), 1))
        before = None
        for t, live in enumerate(going):
            now = forward[edges[t] : edges[t + 1]]
            now *= before[:live] @ self.moves if t else self.start
            total = scale[edges[t] : edges[t + 1]]
            np.add.reduce(now, axis=1, keepdims=True, out=total)
            now /= total
            before = now
        moves, back = np.zeros((states, states)), self.moves.T
        chance = self.emits[seen] / scale
        ahead = np.empty((0, states))
        for t in range(longest - 1, -1, -1):
            now, following = forward[edges[t] : edges[t + 1]], len(ahead)
            if following:
                moves += now[:following].T @ ahead
                later = ahead @ back
                now[:following] *= later
                ahead = chance[edges[t] : edges[t + 1]]
                ahead[:following] *= later
            else:
                ahead = chance[edges[t] : edges[t + 1]]
        emits = [np.bincount(seen, forward[:, s], len(self.emits)) for s in range(states)]
        return forward[: going[0]].sum(0), moves * self.moves, np.stack(emits, 1)

    def log_likelihood(self, texts: list[np.ndarray]) -> np.ndarray:
        """The natural logarithm of each whole text's probability."""
        lengths = np.array([len(text) for text in texts])
        order = np.argsort(-lengths, kind="stable")
        flat = np.concatenate(texts)
        starts = (np.cumsum(lengths) - lengths)[order]
        going = np.searchsorted(-lengths[order], -np.arange(lengths.max()), side="left")
        total, state = np.zeros(len(texts)), self.start
        for t, live in enumerate(going):
            state = (state[:live] @ self.moves if t else state) * self.emits[flat[starts[:live] + t]]
            scale = state.sum(1)
            total[:live] += np.log(scale)
            state /= scale[:, None]
        out = np.empty(len(texts))
        out[order] = total
        return out


def _coded(documents: DataFrame, words: list[bytes], counts: np.ndarray, symbols: int) -> DataFrame:
    """Texts as symbols, with what their frequent words add to the scores, and their other words.

    ``words`` are ordered by falling count; the first ``symbols`` are symbols
    and number ``symbols`` stands for all others.
    """
    logs = np.log10(np.append(counts, 0) + PRIOR)
    logs[-1] = 0  # words outside the table are added later

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = {word: i for i, word in enumerate(words)}
        for batch in batches:
            out = [[] for _ in range(6)]
            for text in batch.column("text").cast(pa.binary()):
                tokens = _tokens(text.as_py())
                found = np.fromiter((number.get(token, len(words)) for token in tokens), np.int64, len(tokens))
                rare = found >= symbols
                others = np.flatnonzero(found == len(words))
                values = (
                    np.minimum(found, symbols).astype("<u2").tobytes(),
                    len(tokens),
                    int(rare.sum()),
                    float(logs[found].sum()),
                    float(logs[found[rare]].sum()),
                    [tokens[i] for i in others],
                )
                for column, value in zip(out, values):
                    column.append(value)
            kinds = (pa.binary(), pa.int64(), pa.int64(), pa.float64(), pa.float64(), pa.list_(pa.binary()))
            made = [pa.array(column, kind) for column, kind in zip(out, kinds)]
            names = ["id", "held_out", "symbols", "n_tokens", "n_rare", "log_counts", "log_rare", "others"]
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("held_out"), *made], names)

    id_type = documents.schema["id"].dataType.simpleString()
    schema = f"""id {id_type}, held_out boolean, symbols binary, n_tokens bigint, n_rare bigint,
        log_counts double, log_rare double, others array<binary>"""
    return documents.select("id", "held_out", "text").mapInArrow(run, schema)


def _pass(coded: DataFrame, model: Model) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Expected counts of one pass over all training texts, summed by Spark."""
    symbols, states = model.emits.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((1 + states + symbols, states))

        def count(texts: list[np.ndarray]) -> None:
            texts.sort(key=len)
            groups = np.cumsum([len(text) for text in texts]) // TOKENS
            for group in np.unique(groups):
                first, last = np.searchsorted(groups, [group, group + 1])
                start, moves, emits = model.expected(texts[first:last])
                sums[0] += start
                sums[1 : 1 + states] += moves
                sums[1 + states :] += emits

        texts, size = [], 0
        for batch in batches:
            for text in batch.column("symbols"):
                texts.append(np.frombuffer(text.as_py(), "<u2"))
                size += len(texts[-1])
                if size >= 16 * TOKENS:
                    count(texts)
                    texts, size = [], 0
        count(texts)
        rows = np.flatnonzero(sums.any(1))
        columns = [pa.array(rows), *(pa.array(sums[rows, s]) for s in range(states))]
        yield pa.RecordBatch.from_arrays(columns, ["row", *(f"s{s}" for s in range(states))])

    columns = [f"s{s}" for s in range(states)]
    parts = coded.where("not held_out").select("symbols").mapInArrow(run, "row bigint, " + ", ".join(f"{c} double" for c in columns))
    summed = parts.groupBy("row").agg(*[F.sum(c).alias(c) for c in columns]).toPandas()
    sums = np.zeros((1 + states + symbols, states))
    sums[summed["row"]] = summed[columns]
    return sums[0], sums[1 : 1 + states], sums[1 + states :]


def train(coded: DataFrame, shares: np.ndarray, states: int = STATES, passes: int = PASSES) -> Model:
    """Fit a model to all training texts; ``shares`` are the symbols' overall probabilities."""
    model = Model.initial(shares, states)
    for _ in range(passes):
        model = model.updated(shares, *_pass(coded, model))
    return model


def _likelihoods(coded: DataFrame, model: Model, rows: int = 1024) -> DataFrame:
    """Replace the symbols of every text by their log10 probability."""
    names = [name for name in coded.columns if name != "symbols"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, rows):
                part = batch.slice(start, rows)
                texts = [np.frombuffer(text.as_py(), "<u2") for text in part.column("symbols")]
                score = pa.array(model.log_likelihood(texts) / np.log(10))
                yield pa.RecordBatch.from_arrays([*(part.column(n) for n in names), score], [*names, "log_symbols"])

    schema = coded.drop("symbols").withColumn("log_symbols", F.lit(0.0)).schema
    return coded.mapInArrow(run, schema)


def score_texts(spark: SparkSession, documents: DataFrame) -> DataFrame:
    """Train on the documents that are not ``held_out`` and score all.

    ``documents`` has ``id``, ``text`` and ``held_out``. The result has one
    row per document: ``id``, ``held_out``, ``n_tokens``, ``n_known`` tokens
    seen in training, ``train_tokens``, ``base_score`` (words drawn
    independently, by their smoothed counts) and ``score`` (this model), both
    as log10 probabilities of the whole text.
    """
    work = Workspace(spark)
    counts = work.put("counts", word_counts(documents.where("not held_out")))
    frequent = frequent_words(counts, FREQUENT).toPandas().sort_values(["n", "word"], ascending=[False, True])
    words, known = frequent["word"].map(bytes).tolist(), frequent["n"].to_numpy(np.int64)
    symbols = min(SYMBOLS, len(words))
    if END in words[symbols:]:
        at = words.index(END)
        order = [at, *(i for i in range(len(words)) if i != at)]
        words, known = [words[i] for i in order], known[order]
    everything = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    total, different = everything
    rare_total, rare_different = total - int(known[:symbols].sum()), different - symbols
    base_room = total + PRIOR * (different + 1)
    rare_room = rare_total + PRIOR * (rare_different + 1)
    shares = np.append(known[:symbols] + PRIOR, rare_room) / (known[:symbols].sum() + PRIOR * symbols + rare_room)

    coded = _coded(documents, words, known, symbols).withColumn("row_id", F.monotonically_increasing_id())
    coded = work.put("coded", coded)
    scored = work.put("scored", _likelihoods(coded, train(coded, shares)))
    others = scored.select("row_id", F.explode("others").alias("word")).join(counts, "word", "left")
    others = others.groupBy("row_id").agg(
        F.sum(F.log10(F.coalesce("n", F.lit(0)) + PRIOR)).alias("log_others"), F.count_if(F.col("n").isNull()).alias("unknown")
    )
    log_others = F.coalesce("log_others", F.lit(0.0))
    return scored.join(others, "row_id", "left").select(
        "id",
        "held_out",
        "n_tokens",
        (F.col("n_tokens") - F.coalesce("unknown", F.lit(0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("log_counts") + log_others - F.col("n_tokens") * F.log10(F.lit(base_room))).alias("base_score"),
        (F.col("log_symbols") + F.col("log_rare") + log_others - F.col("n_rare") * F.log10(F.lit(rare_room))).alias("score"),
    )


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of all stored documents; a fifth of them, by a checksum of the id, is held out."""
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 5 == 1
    documents = read_table(spark, folder, "documents").select(F.col("doc_id").alias("id"), "text", held_out.alias("held_out"))
    return score_texts(spark, documents).withColumnRenamed("id", "doc_id")
