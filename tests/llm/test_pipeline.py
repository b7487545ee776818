"""The corpus pipeline, stage by stage, on odd rows. The credentials are made up."""

import random

import corpus_pipeline
from pyspark.sql import functions as F

from pubmart.session import Workspace


def prose(draw, n):
    return " ".join("".join(draw.choice("abcdefghijklmnop") for _ in range(draw.randrange(2, 9))) for _ in range(n))


def stages(spark, docs):
    """Every stage's result over a table, as the pipeline passes them on."""
    work, out = Workspace(spark), {}
    docs = work.put("documents", docs)
    for name, stage in corpus_pipeline.STAGES:
        docs = work.put(name, stage(spark, docs, "unused"))
        out[name] = docs
    return out


def test_decisions_take_effect(spark, documents):
    draw = random.Random(3)
    texts = [prose(draw, draw.randrange(60, 300)) for _ in range(120)]
    rows = [(i, t, "en", draw.choice(["a", "a", "b", "c", None])) for i, t in enumerate(texts)]
    rows += [(500, texts[5], "en", "a"), (500, texts[5], "en", "a"), (None, texts[6], None, None)]
    rows += [(600, None, "en", "a"), (601, "", "en", "b"), (602, "w " * 5000, "en", "b")]
    rows += [(700, prose(draw, 90) + " password = abcdefghijklmnop " + prose(draw, 40), "en", "a")]
    docs = documents(rows).withColumns({"n_words": F.lit("own"), "row": F.lit(1), "kept": F.lit(False), "path": F.lit(2)})
    out = stages(spark, docs)
    assert all(out[name].columns == docs.columns for name in ("quality", "near_duplicates", "secrets", "mix"))
    ids = {name: [r.doc_id for r in table.select("doc_id").collect()] for name, table in out.items()}
    assert len(ids["quality"]) == len(rows) - 3 and not {600, 601, 602} & set(ids["quality"])
    assert len(ids["near_duplicates"]) == 121 == len(ids["secrets"])
    hidden = out["secrets"].where("doc_id = 700").first().text
    assert "[secret]" in hidden and "abcdefghijklmnop" not in hidden
    untouched = {r.doc_id: r.text for r in out["secrets"].collect()}
    assert all(untouched[i] == t for i, t in enumerate(texts) if i in untouched and i not in (5, 6))
    assert max(map(ids["mix"].count, ids["mix"])) <= 3 and len(ids["mix"]) > 60
    assert sorted(ids["tokens"], key=str) == sorted(ids["mix"], key=str)
    assert all(r.n_tokens * 4 == len(r.ids) > 0 for r in out["tokens"].collect())


def test_stages_without_writing_in_between(spark, documents):
    draw = random.Random(4)
    rows = [(i, prose(draw, 80)) for i in range(30)]
    docs = corpus_pipeline.keep_quality(spark, documents([*rows, (99, "too short")]), "unwritten")
    kept = corpus_pipeline.hide_secrets(spark, corpus_pipeline.keep_one_of_each(spark, docs, "unwritten"), "unwritten")
    assert sorted((r.doc_id, r.text) for r in kept.collect()) == rows


def test_empty_table(spark, documents):
    assert {name: table.count() for name, table in stages(spark, documents([])).items()} == {
        name: 0 for name, _ in corpus_pipeline.STAGES
    }
