"""Token counts against the tokenizer's own library."""

from test_bpe import texts
from tokenizers import Tokenizer

from pubmart.llm import bpe, token_counts


def test_job_matches_library(spark, folder):
    library = Tokenizer.from_file(bpe.word_tokenizer())
    rows = list(enumerate(texts())) + [(None, None), (3, "again " * 2000), (3, "again " * 2000), (4, "aaaaaaa" * 99)]
    got = [tuple(r) for r in token_counts.document_lengths(spark, folder(rows)).collect()]
    want = []
    for number, text in rows:
        count = len(library.encode(text or "", add_special_tokens=False).ids)
        want.append((number, len((text or "").encode()), count, count > 2048))
    assert sorted(got, key=str) == sorted(want, key=str)


def test_empty_table(spark, folder):
    assert token_counts.document_lengths(spark, folder([])).count() == 0
