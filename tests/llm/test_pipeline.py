"""The corpus pipeline on odd documents, and its filters one by one."""

from __future__ import annotations

import corpus_pipeline
from corpus_pipeline import STAGES, drop_near_duplicates, drop_repetitive, hide_personal_data, mix


def made_up_text(seed):
    return " ".join(f"w{seed * 7919 * i % 10007}" for i in range(1, 120))


def test_stages_keep_the_columns_and_clean_documents(spark, tmp_path):
    text = made_up_text(1)
    rows = [(i, made_up_text(i), "en", f"s{i % 3}", 0) for i in range(1, 30)]
    rows += [(100, text, "en", "s0", 0), (101, "spam " * 90, "en", "s0", 0), (102, None, None, None, None), (None, made_up_text(99), None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    good = drop_repetitive(spark, docs, "")
    assert {r.doc_id for r in good.collect()} == {*range(1, 30), 100, None}
    single = drop_near_duplicates(spark, good, "")
    assert sorted(r.doc_id or 0 for r in single.collect()) == list(range(30))
    assert hide_personal_data(spark, single, "").columns == mix(spark, single, "").columns == docs.columns
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert packed and {p.doc_id for p in packed} <= {*range(1, 30), None}
    docs.limit(0).write.parquet(str(tmp_path / "none" / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path / "none")).collect() == []
    assert len(STAGES) == 5


def test_one_row_of_each_group_stays(spark):
    # Texts by number; rows of one number are copies.
    rows = [(7, 1), (None, 1), (3, 1), (None, 2), (None, 3), (None, 3), (5, 4), (5, 4), (5, 5), (None, 6)]
    docs = spark.createDataFrame([(i, made_up_text(n), n) for i, n in rows], "doc_id long, text string, number long")
    got = drop_near_duplicates(spark, docs.repartition(3), "")
    assert got.columns == docs.columns
    assert sorted((r.number, r.doc_id) for r in got.collect()) == [(1, 3), (2, None), (3, None), (4, 5), (5, 5), (6, None)]
