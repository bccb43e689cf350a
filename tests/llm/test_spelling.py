"""Spelling variants against a brute-force search over small made-up vocabularies."""

import random
from collections import Counter

from strata.llm import spelling
from strata.llm.spelling import letter_runs, spelling_variants


def one_edit_apart(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def brute_force(words, least=2, ratio=10):
    counts = {w: n for w, n in Counter(w for w in words if w).items() if n >= least}
    near = {w: [v for v in counts if one_edit_apart(w, v)] for w in counts}
    form = {}
    for w in counts:
        best = min(near[w], key=lambda v: (-counts[v], v), default=None)
        form[w] = best if best and counts[best] >= ratio * counts[w] else None
    rows = set()
    for w in counts:
        root = w
        while form[root]:
            root = form[root]
        rows.add((w, form[w], root, counts[w], len(near[w]), counts.get(form[w])))
    return rows


def made_up_words():
    """Random words over a small alphabet, so that many lie one edit apart."""
    rng = random.Random(5)
    words = []
    for _ in range(400):
        words += ["".join(rng.choice("abé") for _ in range(rng.randrange(1, 7)))] * rng.choice([1, 2, 3, 30, 400])
    chain = ["spelling"] * 2 + ["speling"] * 20 + ["spelng"] * 200 + ["splng"] * 2000
    return words + chain + ["x" * 5000] * 2 + ["x" * 4999] * 30 + ["漢字", "漢字", "漢", "漢", "", None]


def table(spark, words):
    return spark.createDataFrame([(w, 1, "k") for w in words], "word string, n int, near string")


def test_variants_match_brute_force(spark):
    words = made_up_words()
    got = spelling_variants(table(spark, words)).select("word", "form", "root", "n", "n_near", "form_n").collect()
    assert len(got) == len({r["word"] for r in got})
    assert {tuple(r) for r in got} == brute_force(words)


def test_several_passes_give_the_same_pairs(spark, monkeypatch):
    words = made_up_words()
    monkeypatch.setattr(spelling, "MAX_BYTES", 400)
    assert {tuple(r) for r in spelling_variants(table(spark, words)).collect()} == brute_force(words)


def test_no_words(spark):
    assert spelling_variants(table(spark, [None, "", "once"])).count() == 0
    assert spelling_variants(table(spark, [])).count() == 0


def test_letter_runs(spark):
    docs = spark.createDataFrame([(1, "Ünder_Über-long ABCd1e"), (2, None), (None, ""), (3, "été")], "doc_id long, text string")
    runs = lambda *least: sorted((r["doc_id"], r["run"]) for r in letter_runs(docs, *least).collect())
    assert runs() == [(1, "abcd"), (1, "e"), (1, "long"), (1, "Über"), (1, "Ünder"), (3, "été")]
    assert runs(5) == [(1, "Ünder")]
