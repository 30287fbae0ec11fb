"""All stages of the corpus pipeline on a small table with odd rows and clashing column names."""

from __future__ import annotations

from collections import Counter

import corpus_pipeline
from tests.llm.test_documents import edited, prose

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, copy int, copies int"


def table(spark, lang):
    base = prose(1, 200)
    # The credential is made up for the test.
    texts = [base, base, edited(base, [50]), None, "", "12 34 !!", "password = abcdefgh12345678 " + prose(2, 80)]
    texts += [prose(i, 40 + i) for i in range(10, 60)]
    rows = [(i, t, lang, f"s{i % 3}" if i % 7 else None, len(t or ""), 77, 88) for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, (20, prose(99, 50), lang, "s1", 1, 77, 88)], SCHEMA)


def test_stages_keep_columns_and_clean_documents(spark):
    docs = table(spark, "en")
    for name, step in corpus_pipeline.STAGES[:-1]:
        before, docs = docs, corpus_pipeline.stage(step(spark, docs, ""), name)[0]
        assert docs.columns == before.columns
        rows = docs.collect()
        assert {(r["copy"], r["copies"]) for r in rows} == {(77, 88)}
        ids = Counter(r["doc_id"] for r in rows)
        if name == "near_dedup":
            assert not {1, 2} & set(ids) and ids[20] == 2
        if name == "secrets":
            assert not any("abcdefgh12345678" in (r["text"] or "") for r in rows)
        if name == "mix":
            assert max(Counter((r["doc_id"], r["text"]) for r in rows).values()) <= 3
    packed = corpus_pipeline.pack(spark, docs, "").collect()
    assert {r["doc_id"] for r in packed} == set(ids)
    assert all(0 <= r["offset"] and r["offset"] + r["length"] <= 2048 for r in packed)


def test_no_labels_drop_nothing(spark):
    docs = table(spark, None)
    assert corpus_pipeline.language(spark, docs, "").count() == docs.count()
