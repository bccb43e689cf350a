"""Operators on documents, against brute force on small made-up texts."""

import itertools
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from strata.llm.mixing import mix_sources, mixed_documents
from strata.llm.near_duplicates import near_duplicates, without_near_duplicates
from strata.llm.packing import best_boundaries, pack_by_length, pack_documents
from strata.llm.shingles import shingle_set
from strata.llm.token_counts import model_file, safe_parts, token_counts
from strata.llm.toxicity import fit_toxicity, is_held_out, toxicity_scores, without_toxic

SCHEMA = "doc_id long, text string, source string, label string, size int, score int, key string"


def table(spark, rows):
    """Documents with extra columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, text, source, "x", 1, 1, "k") for i, text, source in rows], SCHEMA)


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: random words, with exact, near and farther copies."""
    rng = random.Random(3)
    rows = []
    for i in range(40):
        base = [f"w{rng.randrange(5000)}" for _ in range(rng.choice([6, 60, 200]))]
        for _ in range(rng.choice([1, 1, 2, 6])):
            words = list(base)
            for _ in range(rng.randrange(4)):
                words[rng.randrange(len(words))] = f"new{rng.randrange(5000)}"
            rows.append((len(rows), rng.choice([" ", "\n", "\t "]).join(words).upper(), f"s{i % 4}"))
    odd = [None, "", "  \n", "one two", "One  TWO", "é è"]
    return rows + [(len(rows) + i, text, None) for i, text in enumerate(odd)] + [(None, "no id here at all today", "s1"), rows[0], rows[0]]


def brute_components(rows):
    sets = [set(shingle_set(text).tolist()) for _, text, _ in rows]
    label = list(range(len(rows)))
    for a, b in itertools.combinations(range(len(rows)), 2):
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
            old, new = label[b], label[a]
            label = [new if x == old else x for x in label]
    return [min((rows[i][0] for i in range(len(rows)) if label[i] == mine and rows[i][0] is not None), default=None) for mine in label], sets


def test_near_duplicates_match_brute_force(spark, texts):
    wanted, sets = brute_components(texts)
    got = near_duplicates(table(spark, texts)).select("doc_id", "n_shingles", "component_id").collect()
    order = lambda rows: sorted(map(str, rows))
    assert order(tuple(r) for r in got) == order((row[0], len(s), c) for row, s, c in zip(texts, sets, wanted))
    kept = without_near_duplicates(table(spark, texts))
    assert kept.columns == table(spark, texts).columns
    assert sorted(r["doc_id"] for r in kept.filter("doc_id is not null").collect()) == sorted({c for c in wanted if c is not None})


def test_mix_meets_targets_and_repeats(spark):
    rng = random.Random(1)
    rows = [(i, " ".join(["w"] * rng.randrange(1, 40)), f"s{i % 5}" if i % 9 else None) for i in range(600)] + [(600, None, "s1"), (601, "", "tiny")]
    first = mix_sources(table(spark, rows))
    got = first.select("document.doc_id", "document.source", "size", "source_size", "target", "copies").collect()
    assert sorted(r["doc_id"] for r in got) == list(range(602)) and all(0 <= r["copies"] <= 3 for r in got)
    assert sum({r["source"]: r["target"] for r in got}.values()) == pytest.approx(sum(r["size"] for r in got))
    for source in {r["source"] for r in got}:
        own = [r for r in got if r["source"] == source]
        assert abs(sum(r["size"] * r["copies"] for r in own) - own[0]["target"]) <= 5
    again = {r["doc_id"]: r["copies"] for r in mix_sources(table(spark, rows[::-1])).select("document.doc_id", "copies").collect()}
    assert again == {r["doc_id"]: r["copies"] for r in got}
    assert mixed_documents(table(spark, rows)).count() == sum(again.values())


def test_boundaries_are_optimal():
    rng = np.random.default_rng(0)
    for _ in range(40):
        size, buckets = int(rng.integers(1, 9)), int(rng.integers(1, 6))
        lengths, counts = np.sort(rng.choice(50, size, False)), rng.integers(1, 9, size)
        padded = lambda edges: sum(n * min(e for e in edges if e >= x) for x, n in zip(lengths, counts))
        edges = best_boundaries(lengths, counts, buckets)
        assert len(edges) <= buckets
        assert padded(edges) == min(padded([*some, lengths[-1]]) for r in range(min(buckets, size)) for some in itertools.combinations(lengths[:-1], r))


def test_batches_fit_the_budget(spark):
    rows = [(i, (i * 37) % 300) for i in range(2000)] + [(2000, 5000), (2001, None), (5, 5), (None, 7)]
    got = pack_by_length(spark.createDataFrame(rows, "doc_id long, length int"), budget=1000, buckets=6).toPandas()
    assert len(got) == len(rows) and (got["length"] <= got["padded_length"]).all()
    batches = got.groupby("batch_id").agg(n=("length", "size"), padded=("padded_length", "first"), kinds=("padded_length", "nunique"))
    assert (batches["kinds"] == 1).all() and ((batches["n"] * batches["padded"] <= 1000) | (batches["n"] == 1)).all()
    part_filled = batches[batches["n"] < (1000 // batches["padded"].clip(lower=1)).clip(lower=1)]
    assert part_filled["padded"].is_unique


def test_texts_without_spaces_fill_batches_by_their_tokens(spark):
    rows = [(i, "長い文章には空白がない。" * 500, "s") for i in range(40)] + [(40, "two words", "s"), (41, None, "s")]
    tokens = {r["doc_id"]: r["n_tokens"] for r in token_counts(table(spark, rows), model_file()).collect()}
    got = pack_documents(table(spark, rows)).toPandas()
    assert dict(zip(got["doc_id"], got["length"])) == tokens and tokens[0] > 2000
    assert got.groupby("batch_id")["padded_length"].sum().max() <= 65_536


def test_token_counts_equal_whole_encoding(spark):
    from sentencepiece import SentencePieceProcessor

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    rng = random.Random(5)
    long_text = "".join(rng.choice(["word", " ", "  ", "\n", "é", "▁", "<s>", "12", ") "]) for _ in range(60_000))
    rows = [(1, long_text, "a"), (2, None, "a"), (3, "", "a"), (4, " lead and trail ", None), (4, "x" * 50_000, "a")]
    encoder = SentencePieceProcessor(model_file=path)
    got = token_counts(table(spark, rows), path).collect()
    assert sorted((r["n_bytes"], r["n_tokens"]) for r in got) == sorted((len((t or "").encode()), len(encoder.encode(t or ""))) for _, t, _ in rows)
    assert len(list(safe_parts(long_text))) > 1


def test_toxicity_on_held_out_texts(spark):
    # Made-up insults; half of the toxic texts carry no label.
    rng = random.Random(2)
    rows, marks = [], []
    for i in range(1500):
        toxic = i % 6 == 0
        words = [f"w{rng.randrange(300)}" + "abcdefgh"[rng.randrange(8)] for _ in range(40)] + [rng.choice(["grunkel", "blostard", "fizwit"])] * toxic
        rng.shuffle(words)
        rows.append((i, " ".join(words), "s"))
        if i % 2 == 0 or rng.random() < 0.5:
            marks.append((i, int(toxic)))
    documents = table(spark, rows + [(None, None, None), (7777, "", "s")])
    labels = spark.createDataFrame(marks, "doc_id long, toxic int")
    weights = fit_toxicity(documents, labels, ~is_held_out())
    scores = {r["doc_id"]: r["new"] for r in toxicity_scores(documents.drop("score"), weights).select("doc_id", F.col("score").alias("new")).collect()}
    assert all(0 <= s <= 1 for s in scores.values()) and scores[None] < 0.5 and scores[7777] < 0.5
    assert np.mean([(scores[i] >= 0.5) == (i % 6 == 0) for i in range(1500)]) > 0.97
    assert without_toxic(documents, weights).columns == documents.columns
    assert fit_toxicity(documents, labels.limit(0), ~is_held_out()).keys() == {""}
    for marks in (labels.limit(0), labels.filter("toxic = 0")):  # nothing to learn from: nothing is toxic
        assert without_toxic(documents, fit_toxicity(documents, marks, ~is_held_out())).count() == documents.count()


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert near_duplicates(none).count() == mix_sources(none).count() == pack_documents(none).count() == 0
