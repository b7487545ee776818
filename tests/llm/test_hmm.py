"""The language model against direct counts, exact sums over paths, and held-out texts."""

import itertools
import math
import random
import zlib
from collections import Counter

import numpy as np

from pubmart.llm import hmm


def test_likelihood_sums_over_all_paths():
    draw = np.random.default_rng(1)
    model = hmm.Model.initial(np.array([0.5, 0.3, 0.2]), 3)
    texts = [draw.integers(0, 3, n) for n in (1, 5, 3, 5)]
    got = model.log_likelihood(texts)
    for text, value in zip(texts, got):
        total = 0
        for path in itertools.product(range(3), repeat=len(text)):
            chance = model.start[path[0]] * model.emits[text[0], path[0]]
            for t in range(1, len(text)):
                chance *= model.moves[path[t - 1], path[t]] * model.emits[text[t], path[t]]
            total += chance
        assert math.isclose(value, math.log(total), rel_tol=1e-9)


def test_training_counts_sum_over_all_paths():
    model = hmm.Model.initial(np.array([0.5, 0.3, 0.2]), 2, seed=3)
    pieces = [np.array([0, 1, 2, 0]), np.array([2, 1])]
    start, moves, emits = np.zeros(2), np.zeros((2, 2)), np.zeros((3, 2))
    for text in pieces:
        chances = {}
        for path in itertools.product(range(2), repeat=len(text)):
            chance = model.start[path[0]] * model.emits[text[0], path[0]]
            for t in range(1, len(text)):
                chance *= model.moves[path[t - 1], path[t]] * model.emits[text[t], path[t]]
            chances[path] = chance
        for path, chance in chances.items():
            share = chance / sum(chances.values())
            start[path[0]] += share
            for t, state in enumerate(path):
                emits[text[t], state] += share
                if t:
                    moves[path[t - 1], state] += share
    for got, want in zip(model.expected(pieces), (start, moves, emits)):
        assert np.allclose(got, want)


def test_training_counts_of_long_texts():
    """Unscaled forward and backward probabilities of one text at a time, in numbers of wide range."""
    draw = np.random.default_rng(7)
    model = hmm.Model.initial(np.array([0.4, 0.3, 0.2, 0.1]), 3, seed=2)
    texts = [draw.integers(0, 4, n) for n in (700, 1, 300, 2, 300, 900)]
    got = model.expected(texts)
    model = hmm.Model(*(part.astype(np.longdouble) for part in (model.start, model.moves, model.emits)))
    start, moves, emits = (np.zeros(shape, np.longdouble) for shape in (3, (3, 3), (4, 3)))
    for text in texts:
        ahead, after = [model.start * model.emits[text[0]]], [np.ones(3, np.longdouble)]
        for symbol in text[1:]:
            ahead.append(ahead[-1] @ model.moves * model.emits[symbol])
        for symbol in text[:0:-1]:
            after.append(model.moves @ (model.emits[symbol] * after[-1]))
        after.reverse()
        whole = ahead[-1].sum()
        start += ahead[0] * after[0] / whole
        for t, symbol in enumerate(text):
            emits[symbol] += ahead[t] * after[t] / whole
            if t:
                moves += np.outer(ahead[t - 1], model.emits[symbol] * after[t]) * model.moves / whole
    assert all(np.allclose(a, b.astype(float)) for a, b in zip(got, (start, moves, emits)))


def test_job(spark, folder, monkeypatch):
    monkeypatch.setattr(hmm, "FREQUENT", 40)
    monkeypatch.setattr(hmm, "SYMBOLS", 25)
    draw = random.Random(5)
    topics = [[f"{t}{i}" for i in range(30)] for t in "abc"]
    texts = [" ".join(draw.choice(words) for _ in range(draw.randrange(20, 90))).title() for words in topics * 60]
    rows = list(enumerate([*texts, None, "", "\x0b never seen É", "a1 " * 4000])) + [(None, "a1"), (3, texts[3])]
    got = hmm.document_scores(spark, folder(rows)).collect()
    held = lambda i: zlib.crc32(b"" if i is None else str(i).encode()) % 5 == 1
    split = lambda t: "".join(c.lower() if c.isascii() else c for c in t or "").replace("\x0b", " ").split(" ")
    tokens = lambda t: [w for w in split(t) if w] + ["\n"]
    counts = Counter(w for i, t in rows if not held(i) for w in tokens(t))
    total, room = sum(counts.values()), sum(counts.values()) + 0.5 * (len(counts) + 1)
    want = [
        (i, held(i), len(tokens(t)), sum(w in counts for w in tokens(t)), total,
         round(sum(math.log10((counts[w] + 0.5) / room) for w in tokens(t)), 5))
        for i, t in rows
    ]
    found = [(r.doc_id, r.held_out, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 5)) for r in got]
    assert sorted(found, key=str) == sorted(want, key=str)
    unseen = [r for r in got if r.held_out]
    assert len(unseen) > 20 and sum(r.score for r in unseen) > 0.95 * sum(r.base_score for r in unseen)
    assert all(r.score < 0 for r in got)


def test_nothing_to_learn_from(spark, folder):
    held = next(i for i in range(99) if zlib.crc32(str(i).encode()) % 5 == 1)
    row = hmm.document_scores(spark, folder([(held, "two words")])).first()
    assert (row.n_tokens, row.n_known, row.train_tokens) == (3, 0, 0) and math.isfinite(row.score)


def test_empty_table(spark, folder):
    assert hmm.document_scores(spark, folder([])).count() == 0
