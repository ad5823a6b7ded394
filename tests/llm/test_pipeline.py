"""The corpus pipeline from end to end; all documents are made up for the tests."""

import pytest
from test_corpus import sentence

import corpus_pipeline

# names that the stages use for columns of their own
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, quality int, found string, row int, number string, lines int"


def documents(lang):
    texts = [None, "", "short", *[sentence(i, 120) for i in range(40)], sentence(0, 120), sentence(1, 120) + " end"]
    rows = [(i, t, lang, "s", len(t or ""), 1, "f", 2, "n", 3) for i, t in enumerate(texts)]
    return [*rows, rows[10], (None, sentence(99, 120), lang, None, None, None, None, None, None, None)]


@pytest.mark.parametrize("lang", [None, "en"])
def test_a_clean_corpus_survives(spark, tmp_path, lang):
    """Labelled or not; null, empty, short and repeated texts go, and columns come back as they were."""
    spark.createDataFrame(documents(lang), SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:3]:
        docs = corpus_pipeline.stored(stage(spark, docs, str(tmp_path)), name)
        assert docs.dtypes == spark.createDataFrame([], SCHEMA).dtypes
    kept = docs.collect()
    ids = sorted(r["doc_id"] for r in kept if r["doc_id"] is not None)
    assert len(ids) >= 38 and len(set(ids)) == len(ids) and not {0, 1, 2, 43} & set(ids)
    assert sum(r["doc_id"] is None for r in kept) == 1
    assert {(r["quality"], r["found"], r["row"], r["number"]) for r in kept if r["doc_id"]} == {(1, "f", 2, "n")}


def test_an_empty_corpus_gives_no_sequences(spark, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
