"""The corpus pipeline from documents to batches, on made-up rows written by the tests."""

import os

import pytest

import corpus_pipeline

WORDS = "river stone window garden morning paper bridge winter market letter engine silver forest kitchen harbour".split()


def _text(seed, length=60):
    """Made-up prose; each seed gives its own order of words."""
    state, out = seed * 7919 + 1, []
    for _ in range(length):
        state = (state * 1103515245 + 12345) % 2**31
        out.append(WORDS[(state >> 16) % len(WORDS)])
    return " ".join(out)


@pytest.fixture
def corpus(spark, tmp_path):
    def write(texts, labels):
        rows = [(i, text, "en", "web" if i % 3 else None, len(text or "")) for i, text in enumerate(texts)]
        spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars int").write.parquet(f"{tmp_path}/documents.parquet")
        spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
        return str(tmp_path)
    return write


def test_toxic_texts_and_copies_go(spark, corpus):
    # Half of the texts hold made-up insults, all the same; documents 120 to 129 copy document 1.
    texts = [_text(i) + (" you worthless idiot shut up" * 6 if i % 2 == 0 else "") for i in range(120)] + [_text(1)] * 10
    batches = corpus_pipeline.run(spark, corpus(texts, [(i, 1, int(i % 2 == 0)) for i in range(100)]))
    kept = {r["doc_id"] for r in batches.select("doc_id").distinct().collect()}
    assert kept and all(i % 2 for i in kept) and not kept & set(range(120, 130))
    assert batches.filter("batch_id is null or length > padded_length").isEmpty()


def test_without_labels_clean_texts_stay(spark, corpus):
    folder = corpus([_text(i) for i in range(40)] + [None, ""], [])
    docs = spark.read.parquet(os.path.join(folder, "documents.parquet"))
    assert corpus_pipeline.drop_toxic(spark, docs, folder).count() == 42
    assert not corpus_pipeline.run(spark, folder).isEmpty()


def test_empty_tables(spark, corpus):
    assert corpus_pipeline.run(spark, corpus([], [])).isEmpty()
