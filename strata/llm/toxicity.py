"""Toxicity scores from confirmed toxic examples and unlabelled text.

Only toxic documents are known for certain; any other text may be toxic too.
A linear classifier over words and word beginnings minimises the non-negative
positive-unlabelled risk (Kiryo et al., 2017): the loss on unlabelled text as
negatives, less what the known share of toxic documents adds to it, never
below zero.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.near_duplicates import signature
from strata.llm.shingles import shingle_set
from strata.llm.tables import stored
from strata.sources.tables import read_table

#: Most examples of each kind that the classifier is fitted on, about, and most features it uses.
POSITIVES, UNLABELLED, FEATURES = 10_000, 20_000, 4_096
PREFIXES = (4, 5)
#: Copies among the examples agree in one of so many groups of MinHash values. Of texts with 80% of their shingles in
#: common 98% do, of texts that share a quarter, such as a quoted passage, 3%.
COPY_KEYS, KEY_VALUES = 8, 4
WORD = re.compile(r"[^\W\d_]+")


def text_features(text: str | None) -> set[str]:
    """The distinct lower-case words of a text, and how its longer words begin."""
    found = set(WORD.findall((text or "").lower()))
    return found | {f"{word[:n]}*" for n in PREFIXES for word in found if len(word) > n}


def _feature_counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """In how many toxic and other texts of a batch each feature occurs."""
    for batch in batches:
        seen = Counter((feature, toxic) for text, toxic in zip(batch["text"], batch["toxic"]) for feature in text_features(text))
        yield pd.DataFrame([(f, n * toxic, n * (1 - toxic)) for (f, toxic), n in seen.items()], columns=["feature", "toxic", "other"])


def _copy_keys(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        values = [signature(shingle_set(text))[:COPY_KEYS * KEY_VALUES].reshape(COPY_KEYS, KEY_VALUES) for text in batch["text"]]
        yield batch[["doc_id", "toxic"]].assign(keys=[[group.tobytes() for group in groups] for groups in values])


def without_copies(sample: DataFrame) -> DataFrame:
    """``sample`` (doc_id, text, toxic) with about one text of each group of near copies.

    Otherwise the chance words of a much copied toxic text would seem telling.
    """
    left = sample.mapInPandas(_copy_keys, "doc_id long, toxic int, keys array<binary>")
    for i in range(COPY_KEYS):
        left = (left.groupBy("toxic", F.col("keys")[i]).agg(F.min(F.struct("doc_id", "keys")).alias("first"))
                .select("toxic", "first.doc_id", "first.keys"))
    # No more rows than the sample, which is bounded.
    return sample.join(F.broadcast(left.select("doc_id")), "doc_id", "left_semi")


def _active(vocabulary: dict[str, int]):
    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [sorted(vocabulary[f] for f in text_features(text) if f in vocabulary) for text in batch["text"]]
            yield pd.DataFrame({"toxic": batch["toxic"], "active": rows})
    return find


def fit_positive_unlabelled(positive: list[list[int]], unlabelled: list[list[int]], features: int, prior: float,
                            steps: int = 400, rate: float = 0.05, penalty: float = 1e-5) -> np.ndarray:
    """Weights of a linear classifier over 0/1 features; the last is the bias.

    ``prior`` is the share of positives among unlabelled rows. Uses the sigmoid
    loss, whose bound limits the harm of a wrong ``prior``, and Adam steps over all rows. Where the estimated loss on negatives
    falls below zero, the step undoes it, which keeps the fit from calling
    every unlabelled row negative.
    """
    def packed(rows: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
        own = np.repeat(np.arange(len(rows)), [len(r) for r in rows])
        return own, np.array([f for r in rows for f in r], np.int64)

    def scores(data: tuple[np.ndarray, np.ndarray], size: int) -> np.ndarray:
        return np.bincount(data[0], weights[data[1]], minlength=size) + weights[-1]

    def gradient(data: tuple[np.ndarray, np.ndarray], slope: np.ndarray) -> np.ndarray:
        return np.append(np.bincount(data[1], slope[data[0]], minlength=features), slope.sum())

    weights = np.zeros(features + 1)
    weights[-1] = np.log(prior / (1 - prior))
    p, u, sizes = packed(positive), packed(unlabelled), (len(positive), len(unlabelled))
    mean, square = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, steps + 1):
        zp, zu = scores(p, sizes[0]), scores(u, sizes[1])
        chance_p, chance_u = 1 / (1 + np.exp(-zp)), 1 / (1 + np.exp(-zu))
        as_negative = chance_u.mean() - prior * chance_p.mean()
        of_positive = gradient(p, prior * chance_p * (1 - chance_p) / sizes[0])
        slope = gradient(u, chance_u * (1 - chance_u) / sizes[1]) - of_positive
        if as_negative < 0:
            slope = -slope
        else:
            slope = slope - of_positive
        slope[:-1] += penalty * weights[:-1]
        mean, square = 0.9 * mean + 0.1 * slope, 0.999 * square + 0.001 * slope ** 2
        weights = weights - rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.999 ** step)) + 1e-8)
    return weights


def fit_toxicity(documents: DataFrame, labels: DataFrame, allowed: Column) -> dict[str, float]:
    """Weight by feature, with the bias under the empty string.

    Learns from documents (doc_id, text) for which ``allowed`` holds: those
    that ``labels`` (doc_id, toxic) marks toxic, and others as unlabelled text,
    a bounded sample of each. The share of toxic documents is that among the
    allowed labels, rather high for the unlabelled sample, which lacks the known
    ones; this finds more toxic texts for a few false alarms. Without a toxic example, or any label, every text gets the
    same low score and counts as clean.
    """
    marks = labels.filter(allowed & F.col("toxic").isNotNull()).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    ids = stored(documents.select("doc_id").filter(allowed).distinct().join(marks, "doc_id", "left")
                 .select("doc_id", "toxic"), "examples")
    known, toxic, total = ids.agg(F.count("toxic"), F.coalesce(F.sum("toxic"), F.lit(0)), F.count(F.lit(1))).first()
    if not toxic:
        return {"": -float(np.log(2 * known + 3))}
    prior = min(toxic / known, 0.5)
    if total == toxic:
        return {"": float(np.log(prior / (1 - prior)))}
    is_toxic = F.coalesce(F.col("toxic"), F.lit(0)) == 1
    share = F.when(is_toxic, POSITIVES / toxic).otherwise(UNLABELLED / (total - toxic))
    chosen = ids.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < share * (1 << 30)).select("doc_id", is_toxic.cast("int").alias("toxic"))
    # About POSITIVES + UNLABELLED ids at any input size, so the texts need no shuffle.
    sample = stored(documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"), "copies")
    sample = stored(without_copies(sample), "sample")

    n_toxic, n_other = sample.agg(F.sum("toxic"), F.sum(1 - F.col("toxic"))).first()
    counts = sample.mapInPandas(_feature_counts, "feature string, toxic long, other long").groupBy("feature").agg(
        F.sum("toxic").alias("toxic"), F.sum("other").alias("other"))
    # Likelihood ratio against features that toxic texts hold no more often than
    # others; past twice the log of the number tried, chance gives less than one.
    counts = stored(counts, "features")
    seen, usual = F.col("toxic") + F.col("other"), n_toxic / (n_toxic + n_other)
    part = lambda n, share: F.when(n > 0, n * F.log(n / (seen * share))).otherwise(0.0)
    ratio = 2 * (part(F.col("toxic"), usual) + part(F.col("other"), 1 - usual))
    telling = (counts.filter((F.col("toxic") > seen * usual) & (ratio > 2 * float(np.log(counts.count() + 1))))
               .orderBy(ratio.desc(), "feature").limit(FEATURES).select("feature").collect())
    vocabulary = {row["feature"]: i for i, row in enumerate(telling)}
    rows = sample.select("toxic", "text").mapInPandas(_active(vocabulary), "toxic int, active array<int>").collect()
    weights = fit_positive_unlabelled([r["active"] for r in rows if r["toxic"]], [r["active"] for r in rows if not r["toxic"]],
                                      len(vocabulary), prior)
    return {feature: float(weights[i]) for feature, i in vocabulary.items()} | {"": float(weights[-1])}


def toxicity_scores(documents: DataFrame, weights: dict[str, float]) -> DataFrame:
    """Adds ``score``, from 0 to 1, to ``documents``; only ``text`` is read for it.

    Null and empty texts get the score of a text without any telling word.
    """
    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        total = [sum(weights[f] for f in text_features(text) if f in weights) + weights[""] for text in texts]
        return pd.Series(1 / (1 + np.exp(-np.clip(np.array(total, dtype=float), -500, 500))))

    return documents.withColumn("score", score("text"))


def is_held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document's labels are kept for testing: every fifth by CRC-32 of its id.

    Rows without an id are held out.
    """
    return F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit("")).cast("binary")) % 5 == 0


def without_toxic(documents: DataFrame, weights: dict[str, float]) -> DataFrame:
    """The rows of ``documents`` that score below 0.5, with all their columns."""
    rows = documents.select(F.struct("*").alias("document"), "text")
    return toxicity_scores(rows, weights).filter("score < 0.5").select("document.*")


def toxicity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    weights = fit_toxicity(documents, read_table(spark, data_dir, "labels").select("doc_id", "toxic"), ~is_held_out())
    return toxicity_scores(documents, weights).select("doc_id", is_held_out().alias("held_out"), "score",
                                                      (F.col("score") >= 0.5).cast("int").alias("predicted"))
