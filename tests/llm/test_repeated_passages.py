"""Repeated passages against a brute-force search over small made-up texts."""

import random
from collections import Counter

import pytest

from strata.llm import repeated_passages
from strata.llm.repeated_passages import without_repeated_passages


def brute_force(rows, window):
    words = [(text or "").encode().split() for _, text in rows]
    seen = Counter(tuple(w[i:i + window]) for w in words for i in range(len(w) - window + 1))
    out = []
    for (doc_id, _), w in zip(rows, words):
        gone = set()
        for i in range(len(w) - window + 1):
            if seen[tuple(w[i:i + window])] > 1:
                gone.update(range(i, i + window))
        out.append((doc_id, len(w), len(gone), b" ".join(x for i, x in enumerate(w) if i not in gone).decode()))
    return sorted(out, key=str)


@pytest.fixture(scope="module")
def rows():
    """Made-up texts that share passages of all lengths around the window, at all offsets."""
    rng = random.Random(8)
    fresh = lambda n: [f"w{rng.randrange(10 ** 6)}" for _ in range(n)]
    passages = [fresh(n) for n in (6, 7, 8, 13, 34, 35, 36, 60, 200)]
    texts = []
    for _ in range(120):
        parts = [fresh(rng.randrange(40)) for _ in range(3)] + [rng.choice(passages) for _ in range(rng.randrange(3))]
        rng.shuffle(parts)
        texts.append(rng.choice([" ", "\n", " \t"]).join(w for part in parts for w in part))
    long = " ".join(fresh(30_000) + passages[7] + fresh(100))
    odd = [None, "", " \n", "a b c", "ab " * 100, "é é x " * 40, " ".join(fresh(50)).upper(), "x" * 700_000 + " " + " ".join(passages[8])]
    texts += [long, *odd, texts[0], texts[1]]
    return list(enumerate(texts)) + [(0, texts[0]), (None, texts[5])]


@pytest.mark.parametrize("window", [7, 8, 35])
@pytest.mark.parametrize("small", [True, False])
def test_removed_words_match_brute_force(spark, rows, window, small, monkeypatch):
    if small:
        monkeypatch.setattr(repeated_passages, "BATCH_BYTES", 3_000)
        monkeypatch.setattr(repeated_passages, "RANGE_BYTES", 50_000)
    docs = spark.createDataFrame([(i, text, 1, "x") for i, text in rows], "doc_id long, text string, spans int, text_hash string")
    got = without_repeated_passages(docs, window).collect()
    assert sorted(((r["doc_id"], r["n_words"], r["n_removed"], r["kept"]) for r in got), key=str) == brute_force(rows, window)
    assert all(sum(s["end"] - s["start"] for s in r["repeats"]) == r["n_removed"] for r in got)


def test_no_documents(spark):
    assert without_repeated_passages(spark.createDataFrame([], "doc_id long, text string")).count() == 0
