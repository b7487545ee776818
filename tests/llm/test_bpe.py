"""BPE encoding and decoding against the tokenizer's own library."""

import hashlib
import random
import struct

import pytest
from tokenizers import Tokenizer

from pubmart.llm import bpe


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(bpe.word_tokenizer())


def texts():
    draw = random.Random(1)
    letters = "aAbeEiorstn'dlmΣσςßİıéÉñ漢字あ한글🙂👩‍🔬0123½²Ⅳ.,!?<|>-_\"\x1c\x1d\x85\xa0 ​　́̈ \t\n\r\x0b\x0c"
    odd = ["", " ", "<|endoftext|>", "a<|startoftext|>b <|endoftext|><|endoftext", "I'LL we've it's'", "é ́a"]
    odd += ["".join(draw.choice(letters) for _ in range(draw.randrange(1, 200))) for _ in range(300)]
    return [*odd, "an" * 4000, "the quick brown fox " * 50, "a!b?" * 1000]


def test_job_matches_library(spark, folder, library):
    rows = list(enumerate(texts())) + [(None, None), (3, "again"), (3, "again")]
    got = [tuple(r) for r in bpe.document_tokens(spark, folder(rows)).collect()]
    want = []
    for number, text in rows:
        ids = library.encode(text or "", add_special_tokens=False).ids
        decoded = library.decode(ids, skip_special_tokens=False)
        packed = struct.pack(f"<{len(ids)}I", *ids)
        want.append((number, len(ids), hashlib.sha256(packed).hexdigest(), hashlib.sha256(decoded.encode()).hexdigest()))
    assert sorted(got, key=str) == sorted(want, key=str)


def test_other_columns_stay(spark):
    frame = spark.createDataFrame([("hello", None, [1]), (None, "x", None)], "text string, ids string, more array<int>")
    out = bpe.encode(frame, bpe.word_tokenizer())
    assert out.columns == ["text", "more", "ids"]
    assert [(r.text, r.more, len(r.ids)) for r in out.collect()] == [("hello", [1], 4), (None, None, 0)]
    both = bpe.round_trip(frame, bpe.word_tokenizer())
    assert both.columns == ["text", "more", "ids", "decoded"]
    assert both.collect() == bpe.decode(out, bpe.word_tokenizer()).collect()


def test_empty_table(spark, folder):
    assert bpe.document_tokens(spark, folder([])).count() == 0
