"""The stages of the corpus pipeline on odd rows.  All texts and labels are made up for the tests."""

from __future__ import annotations

import os
import random
import shutil

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from wordtide.llm import near_duplicates, records

COLUMNS = ("doc_id long, text string, lang string, source string, n_chars long, _id long, row string, "
           "spans int, cut int, own_text string, times int")


@pytest.fixture(scope="module")
def texts():
    pick = random.Random(11)
    words = [("".join(pick.choices("abcdefgh", k=pick.randint(2, 8)))) for _ in range(300)]
    return [" ".join(pick.choices(words, k=90)) for _ in range(40)]


def frame(spark, rows):
    """Rows of id and text, with columns whose names the stages might use themselves."""
    return spark.createDataFrame(
        [(i, t, "en", "s", len(t or ""), 7, "r", 1, 1, "x", 3) for i, t in rows], COLUMNS)


def test_one_row_of_each_group_stays(spark, texts):
    near = texts[3].replace(texts[3].split(" ")[40], "changed", 1)
    rows = [(1, texts[0]), (1, texts[0]), (2, texts[0]), (None, texts[1]), (None, texts[1]), (5, texts[1]),
            (None, texts[2]), (None, texts[2]), (7, texts[3]), (7, near), (8, texts[4]), (8, texts[5]),
            (9, ""), (9, ""), (10, None), (None, None), (None, None)]
    docs = frame(spark, rows)
    left = near_duplicates.without_near_duplicates(docs)
    assert left.columns == docs.columns
    got = [(r.doc_id, r.text) for r in left.collect()]
    assert len(got) == len(set(got)) == 9
    want = {(1, texts[0]), (5, texts[1]), (None, texts[2]), (8, texts[4]), (8, texts[5]),
            (9, ""), (10, None), (None, None)}
    assert want < set(got) and len(set(got) & {(7, texts[3]), (7, near)}) == 1


def test_repeated_rows_come_out_once_with_their_text(spark, texts, tmp_path):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    rows = [(i, t) for i, t in enumerate(texts)] * 2 + [(None, "a " + texts[0][:90]), (90, ""), (91, None)]
    frame(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(i, 1) for i in range(40)], "doc_id long, quality int").write.parquet(
        str(tmp_path / "labels.parquet"))
    docs = spark.read.parquet(str(tmp_path / "documents.parquet"))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
    kept = {(r.doc_id, r.text) for r in docs.collect() if r.doc_id is not None and r.doc_id < 40}
    assert kept == set(enumerate(texts))
    out = corpus_pipeline.run(spark, str(tmp_path))
    assert {r.doc_id for r in out.where(F.length("ids") > 0).collect()} >= set(range(40))


def test_copied_records_read_the_same(spark, texts, tmp_path):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    records.write_sequences(frame(spark, enumerate(texts)), str(tmp_path / "a"), path)
    shutil.copytree(tmp_path / "a", tmp_path / "b")
    first, copy = (sorted(records.read_sequences(spark, str(tmp_path / name)).collect()) for name in "ab")
    assert first == copy and len(first) == len(texts)
    shutil.copy(next((tmp_path / "a" / "data").glob("part*")), tmp_path / "b" / "data" / "part-unlisted.txt")
    with pytest.raises(Exception, match="not in the index"):
        records.read_sequences(spark, str(tmp_path / "b")).collect()


def test_trusted_texts_are_the_same_either_way(spark, texts, monkeypatch):
    from wordtide.llm import language_model
    docs = frame(spark, [*enumerate(texts), (None, "a"), (3, texts[3])])
    trusted = spark.createDataFrame([(i,) for i in range(0, 90, 3)], "doc_id long")
    found = []
    for sent in (1_000_000, 0):
        monkeypatch.setattr(language_model, "SENT_IDS", sent)
        found.append(sorted(language_model._texts_of(docs, trusted).collect()))
    assert found[0] == found[1] and len(found[0]) == 15
