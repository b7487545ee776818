"""Packed rows hold every token of every document once."""

import random

import numpy as np

from pubmart.llm import packing


def test_round_trip(spark):
    draw = random.Random(8)
    sizes = [0, 1, 63, 64, 65, 128, 1000] + [draw.randrange(1, 90) for _ in range(300)]
    ids = {i: np.array([draw.randrange(50000) for _ in range(n)], "<u4") for i, n in enumerate(sizes)}
    rows = [(i, bytearray(x.tobytes())) for i, x in ids.items()] + [(999, None)]
    encoded = spark.createDataFrame(rows, "doc_id bigint, ids binary").repartition(3)
    packed = packing.pack(encoded, pad=7, capacity=64, group=5000).collect()
    found = {i: {} for i in ids}
    for row in packed:
        tokens, positions = np.frombuffer(row.input_ids, "<u4"), np.frombuffer(row.position_ids, "<u4")
        assert len(tokens) == len(positions) == 64 and row.cu_seqlens[-1] == row.n_tokens
        assert (tokens[row.n_tokens :] == 7).all()
        for doc, start, a, b in zip(row.doc_ids, row.starts, row.cu_seqlens, row.cu_seqlens[1:]):
            found[doc][start] = tokens[a:b]
            assert positions[a:b].tolist() == list(range(b - a))
    for i, x in ids.items():
        parts = [part for _, part in sorted(found[i].items())]
        assert np.array_equal(np.concatenate(parts) if parts else np.array([], "<u4"), x)
    assert len(packed) <= 1.05 * sum(sizes) / 64 + 6


def test_best_fit_is_the_tightest():
    assert packing.best_fit(np.array([5, 6, 4, 3, 2]), 10) == [[1, 2], [0, 3, 4]]


def test_job(spark, folder, tokenizer_dir):
    rows = [(1, "one two three"), (None, "four"), (2, None), (3, "long " * 5000), (3, "long " * 5000)]
    folder = folder(rows)
    packed = packing.packed_documents(spark, folder).collect()
    library = packing.encoding(packing.read_source(f"{tokenizer_dir}/byte_bpe_50k.tiktoken"))
    tokens = [token for r in packed for token in np.frombuffer(r.input_ids, "<u4")[: r.n_tokens].tolist()]
    want = [token for _, text in rows for token in library.encode_ordinary(text or "")]
    assert sorted(tokens) == sorted(want)
    assert {d for r in packed for d in r.doc_ids} == {1, None, 3}


def test_empty_table(spark, folder):
    assert packing.packed_documents(spark, folder([])).count() == 0
