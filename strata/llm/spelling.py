"""Spelling variants: words one edit apart, and the common form each belongs to.

Every deletion and replacement of each word is hashed and looked up in Bloom
filters of the vocabulary, one for each word length. Only edits that a filter
lets through are written out and joined with the vocabulary, which removes the
filters' false positives. Insertions are the deletions of the other word.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.bloom import BYTES_PER_KEY, MAX_BYTES, bloom_filters, may_hold
from strata.llm.shingles import MULTIPLIER, mix
from strata.llm.tables import stored

#: Words of one task, and edits that are hashed at once.
TASK_WORDS, EDITS = 20_000, 1_000_000
INVERSE = np.uint64(pow(int(MULTIPLIER), -1, 2 ** 64))
LETTERS = r"[A-Za-zÀ-ÿ]"


def letter_runs(documents: DataFrame, shortest: int = 1) -> DataFrame:
    """doc_id and ``run`` of each maximal run of Latin letters in the texts, A-Z lower-cased.

    Runs of fewer than ``shortest`` letters are left out; null texts have none.
    """
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    runs = F.explode(F.regexp_extract_all("text", F.lit(f"{LETTERS}{{{shortest},}}"), F.lit(0)))
    return documents.select("doc_id", runs.alias("run")).select("doc_id", F.translate("run", upper, upper.lower()).alias("run"))


def _letter_hashes(codes: np.ndarray) -> np.ndarray:
    return mix(codes.astype(np.uint64) + MULTIPLIER)


def _powers(length: int) -> np.ndarray:
    return np.cumprod(np.r_[np.uint64(1), np.full(length - 1, MULTIPLIER)], dtype=np.uint64)


def _by_length(words: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row numbers and code points of the words of each length."""
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    for length in np.unique(lengths[lengths > 0]):
        rows = np.flatnonzero(lengths == length)
        step = max(1, EDITS // int(length))
        for at in range(0, len(rows), step):
            own = rows[at:at + step]
            yield own, np.frombuffer("".join(words[i] for i in own).encode("utf-32-le", "surrogatepass"), np.uint32).reshape(len(own), length)


def _hash_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The length (shard) and hash of each word."""
    for batch in batches:
        for _, codes in _by_length(batch.column("word").to_pylist()):
            hashes = mix((_letter_hashes(codes) * _powers(codes.shape[1])).sum(axis=1, dtype=np.uint64))
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(codes), codes.shape[1], np.int64)), pa.array(hashes.view(np.int64))], ["shard", "hash"])


def likely_edits(words: list[str], alphabet: np.ndarray, filters: dict[int, np.ndarray]) -> Iterator[tuple[int, str]]:
    """Row number and text of each edit of ``words`` that the filters may hold.

    Edits are deletions, and replacements by a later letter of ``alphabet``:
    each pair of words one edit apart is found from one of its two sides.
    """
    letters, letter_hashes = [chr(a) for a in alphabet], _letter_hashes(alphabet)
    for rows, codes in _by_length(words):
        length = codes.shape[1]
        powers = _powers(length)
        terms = _letter_hashes(codes) * powers
        until = np.cumsum(terms, axis=1, dtype=np.uint64)
        whole = until[:, -1:]
        shorter = mix(until - terms + (whole - until) * INVERSE)
        last_of_run = np.c_[codes[:, :-1] != codes[:, 1:], np.ones(len(codes), bool)]
        for row, at in np.argwhere(may_hold(filters.get(length - 1), shorter) & last_of_run).tolist():
            word = words[rows[row]]
            yield rows[row], word[:at] + word[at + 1:]
        if length not in filters:
            continue
        for at in range(length):
            step = max(1, EDITS // len(alphabet))
            for start in range(0, len(rows), step):
                part = slice(start, start + step)
                edited = mix((whole[part] - terms[part, at:at + 1]) + letter_hashes * powers[at])
                found = may_hold(filters[length], edited) & (alphabet > codes[part, at:at + 1])
                for row, letter in np.argwhere(found).tolist():
                    word = words[rows[start + row]]
                    yield rows[start + row], word[:at] + letters[letter] + word[at + 1:]


def near_words(vocabulary: DataFrame) -> DataFrame:
    """Each pair of words exactly one inserted, deleted or replaced code point apart, both ways round.

    ``vocabulary`` (word, n) has each word once. Returns word, near and near_n.
    """
    spark = vocabulary.sparkSession
    size = vocabulary.count()
    alphabet = np.array(sorted(ord(row[0]) for row in vocabulary.select(F.explode(F.split("word", "")).alias("letter"))
                               .filter("letter <> ''").distinct().collect()), np.uint32)
    passes = -(-size * BYTES_PER_KEY // MAX_BYTES) or 1
    dealt = vocabulary.repartition(size // TASK_WORDS + 1, "word")
    found = None
    for k in range(passes):
        part = vocabulary.filter(F.pmod(F.xxhash64("word"), F.lit(passes)) == k).select("word")
        filters = spark.sparkContext.broadcast(bloom_filters(part.mapInArrow(_hash_words, "shard long, hash long")))

        def probe(batches: Iterator[pa.RecordBatch], filters=filters) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for start in range(0, batch.num_rows, 1_000):
                    words = batch.slice(start, 1_000)
                    rows, edits = [], []
                    for row, edit in likely_edits(words.column("word").to_pylist(), alphabet, filters.value):
                        rows.append(row)
                        edits.append(edit)
                    yield pa.RecordBatch.from_arrays([*words.take(pa.array(rows, pa.int64())).columns, pa.array(edits, pa.string())], ["word", "n", "edit"])

        edits = dealt.select("word", "n").mapInArrow(probe, "word string, n long, edit string")
        found = edits if found is None else found.unionByName(edits)
    pairs = found.join(vocabulary.select(F.col("word").alias("edit"), F.col("n").alias("edit_n")), "edit")
    if passes > 1:  # a filter of another pass may have let the edit through as well
        pairs = pairs.distinct()
    both = F.explode(F.array(F.struct("word", F.col("edit").alias("near"), F.col("edit_n").alias("near_n")),
                             F.struct(F.col("edit").alias("word"), F.col("word").alias("near"), F.col("n").alias("near_n"))))
    return pairs.select(both.alias("pair")).select("pair.*")


def spelling_variants(words: DataFrame, least: int = 2, ratio: int = 10) -> DataFrame:
    """The common form of each word, from ``words`` with one row per occurrence.

    Words with at least ``least`` occurrences (n) are the vocabulary. A word's
    form is its most frequent neighbour (ties: the first in code-point order)
    if that occurs at least ``ratio`` times as often, else null; ``root``
    follows the forms to the last. Returns word, form, root, n, n_near and
    form_n. Null and empty words don't count, other columns are ignored, and no
    words give no rows.
    """
    vocabulary = stored(words.filter("word <> ''").groupBy("word").agg(F.count("*").alias("n")).filter(F.col("n") >= least), "vocabulary")
    best = F.min(F.struct((-F.col("near_n")).alias("less"), "near"))
    near = near_words(vocabulary).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    is_form = -F.col("best.less") >= ratio * F.col("n")
    rows = stored(vocabulary.join(near, "word", "left").select(
        "word", F.when(is_form, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(is_form, -F.col("best.less")).alias("form_n")), "forms")
    roots = rows.filter("form is not null").select("word", F.col("form").alias("root"))
    # Each step to a form multiplies n by the ratio, and each join doubles the steps followed.
    steps = math.log(max(2, rows.agg(F.max("n")).first()[0] or 0), ratio)
    for _ in range(math.ceil(math.log2(max(1, steps)))):
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = stored(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "roots")
    return (rows.join(roots, "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))
