"""Removing passages that several documents, or one document twice, hold word for word.

A passage counts from ``window`` words on. Each such window holds a whole block
of about half its words that starts at a multiple of the block's length. So the
search indexes only these blocks, which don't overlap, and probes them with the
words at every position of every text. Hits are then extended: each window
around a hit is compared as a whole, and windows that recur and overlap join
into maximal repeats.

Windows travel as arrays of hashes, one row for each batch of texts and range of
hashes. A batch sends equal windows once, so a passage that is everywhere costs
a task one entry per batch, not one per copy.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.bloom import bloom_filters, may_hold
from strata.llm.shingles import MULTIPLIER, mix
from strata.llm.tables import stored
from strata.sources.tables import read_table

#: Bytes of text that are hashed together, that make a batch, and whose windows meet in one task.
HASH_BYTES, BATCH_BYTES, RANGE_BYTES = 2 ** 19, 2 ** 22, 2 ** 24
INVERSE = np.uint64(pow(int(MULTIPLIER), -1, 2 ** 64))
IS_SPACE = np.isin(np.arange(256), [32, *range(9, 14)])
BYTE_HASHES = mix(np.arange(256, dtype=np.uint64) + MULTIPLIER)
SPANS = "array<struct<start:int,end:int>>"
PACKED = {"hash_range": "long", "batch": "long", "windows": "binary", "places": "binary", "texts": "binary", "sizes": "binary", "later": "binary", "same_as": "binary"}


@lru_cache(maxsize=4)
def _powers(base: np.uint64, length: int) -> np.ndarray:
    return np.cumprod(np.r_[np.uint64(1), np.full(length, base)], dtype=np.uint64)


def _sums(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the slices of ``values``, alike wherever a slice lies."""
    length = 1 << max(1, len(values)).bit_length()
    until = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _powers(MULTIPLIER, length)[:len(values)], out=until[1:])
    return mix((until[ends] - until[starts]) * _powers(INVERSE, length)[starts])


def word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of ``texts``, one text after the other, and the number of words of each."""
    data = np.frombuffer(b" ".join([b"", *texts, b""]), np.uint8)
    space = IS_SPACE[data]
    starts = np.flatnonzero(space[:-1] & ~space[1:]) + 1
    ends = np.flatnonzero(~space[:-1] & space[1:]) + 1
    bounds = np.cumsum([1, *(len(text) + 1 for text in texts)])
    hashes, at = np.empty(len(starts), np.uint64), 0
    while at < len(starts):
        until = max(at + 1, int(np.searchsorted(ends, starts[at] + HASH_BYTES)))
        first, last = starts[at], ends[until - 1]
        hashes[at:until] = _sums(BYTE_HASHES[data[first:last]], starts[at:until] - first, ends[at:until] - first)
        at = until
    return hashes, np.diff(np.searchsorted(starts, bounds))


def _batches(rows: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """``rows`` in runs of about BATCH_BYTES of text each."""
    sizes = np.cumsum(pc.binary_length(rows.column("text")).to_numpy(), dtype=np.int64)
    start = 0
    while start < rows.num_rows:
        end = max(start + 1, int(np.searchsorted(sizes, (sizes[start - 1] if start else 0) + BATCH_BYTES)))
        yield rows.slice(start, end - start)
        start = end


def _marked(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Which of ``size`` places lie in one of the spans."""
    change = np.zeros(size + 1, np.int64)
    np.add.at(change, starts, 1)
    np.add.at(change, ends, -1)
    return np.cumsum(change[:-1]) > 0


def _runs(marks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of true values."""
    change = np.diff(np.r_[False, marks, False].astype(np.int8))
    return np.flatnonzero(change == 1), np.flatnonzero(change == -1)


def _span_arrays(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row numbers, starts and ends of a column of spans."""
    sizes = column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    spans = column.flatten()
    return np.repeat(np.arange(len(sizes)), sizes), spans.field("start").to_numpy(), spans.field("end").to_numpy()


def _planes(numbers: np.ndarray) -> bytes:
    """Rising numbers as the bytes of their differences, high bytes apart, which compress well."""
    return np.diff(numbers, prepend=0).astype(np.uint32).view(np.uint8).reshape(-1, 4).T.tobytes()


def _from_planes(data: bytes) -> np.ndarray:
    return np.cumsum(np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(4, -1).T).view(np.uint32).ravel(), dtype=np.int64)


def _grouped(labels: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """The distinct labels and the places of each."""
    order = np.argsort(labels, kind="stable")
    named, first = np.unique(labels[order], return_index=True)
    return named, np.split(order, first[1:])


def _recurring(texts: DataFrame, width: int, ranges: int, anchored: bool) -> DataFrame:
    """Where windows of ``width`` words start that also start elsewhere: text_hash, spans.

    With ``anchored``, one of the equal windows must start at a multiple of
    ``width``. Else only windows that start inside the ``spans`` of ``texts`` count.
    """
    kind = np.uint32 if anchored else np.uint64
    packed = pa.schema([(name, pa.int64() if name in ("hash_range", "batch") else pa.binary()) for name in PACKED])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for rows in (part for batch in batches for part in _batches(batch)):
            words, sizes = word_hashes(rows.column("text").cast(pa.binary()).to_pylist())
            first = np.cumsum(sizes) - sizes
            within = np.arange(len(words)) - np.repeat(first, sizes)
            whole = within + width <= np.repeat(sizes, sizes)
            if not anchored:
                row, starts, ends = _span_arrays(rows.column("spans"))
                whole &= _marked(len(words), first[row] + starts, first[row] + ends)
            places = np.flatnonzero(whole)
            if not len(places):
                continue
            number += 1
            hashes, at, which, copies = np.unique(_sums(words, places, places + width), return_index=True, return_inverse=True, return_counts=True)
            aligned = np.zeros(len(hashes), bool)
            aligned[which[within[places] % width == 0]] = True
            later = np.ones(len(places), bool)
            later[at] = False
            texts_row = [rows.column("text_hash").to_numpy().tobytes(), sizes.astype(np.uint32).tobytes(),
                         places[later].astype(np.uint32).tobytes(), places[at[which[later]]].astype(np.uint32).tobytes()]
            out = [(number % ranges, number, None, None, *texts_row)]
            sent = (hashes.astype(kind) & ~kind(3)) | ((copies > 1) * kind(2)).astype(kind) | aligned.astype(kind)
            where = (((hashes >> np.uint64(32)) * np.uint64(ranges)) >> np.uint64(32)).astype(np.int64)
            for k, own in zip(*_grouped(where)):
                own = own[np.argsort(at[own])]
                out.append((int(k), number, sent[own].tobytes(), _planes(places[at[own]]), None, None, None, None))
            yield pa.RecordBatch.from_pylist([dict(zip(packed.names, row)) for row in out], packed)

    def meet(key: tuple, rows: pa.Table) -> pa.Table:
        sent = rows.filter(rows["windows"].is_valid())
        found = [np.frombuffer(x.as_buffer(), kind) for x in sent["windows"]]
        windows = np.concatenate([np.empty(0, kind), *found])
        _, which, copies = np.unique(windows >> kind(2), return_inverse=True, return_counts=True)
        recurs, at_block = copies > 1, np.full(len(copies), not anchored)
        recurs[which[(windows & kind(2)) > 0]] = True
        at_block[which[(windows & kind(1)) > 0]] = True
        hit = np.split((recurs & at_block)[which], np.cumsum([len(x) for x in found])[:-1]) if found else []
        places = [_planes(_from_planes(x.as_py())[own]) for x, own in zip(sent["places"], hit)]
        sent = sent.set_column(sent.schema.get_field_index("places"), "places", pa.array(places, pa.binary()))
        return pa.concat_tables([sent, rows.filter(rows["texts"].is_valid())]).drop_columns(["hash_range", "windows"])

    def unpack(key: tuple, rows: pa.Table) -> pa.Table:
        own = rows.filter(rows["texts"].is_valid()).to_pylist()[0]
        hashes, sizes = np.frombuffer(own["texts"], np.int64), np.frombuffer(own["sizes"], np.uint32).astype(np.int64)
        marks = np.zeros(sizes.sum(), bool)
        for places in rows["places"].drop_null():
            marks[_from_planes(places.as_py())] = True
        later, same_as = (np.frombuffer(own[c], np.uint32) for c in ("later", "same_as"))
        marks[later] = marks[same_as]
        ends = np.cumsum(sizes)
        # A window never crosses into the next text, so a run of starts doesn't either.
        starts, stops = _runs(marks)
        row = np.searchsorted(ends, starts, "right")
        first = (ends - sizes)[row]
        texts_hit, sizes_hit = np.unique(row, return_counts=True)
        spans = pa.StructArray.from_arrays([pa.array((starts - first).astype(np.int32)), pa.array((stops - first).astype(np.int32))], ["start", "end"])
        return pa.table({"text_hash": pa.array(hashes[texts_hit]), "spans": pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(sizes_hit)].astype(np.int32)), spans)})

    met = (texts.mapInArrow(pack, ", ".join(map(" ".join, PACKED.items()))).groupBy("hash_range")
           .applyInArrow(meet, "batch long, places binary, texts binary, sizes binary, later binary, same_as binary"))
    found = met.groupBy("batch").applyInArrow(unpack, f"text_hash long, spans {SPANS}")
    # Copies of a text all get the same spans.
    return stored(found.groupBy("text_hash").agg(F.first("spans").alias("spans")), "repeats")


def _split_by(texts: DataFrame, found: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The rows of ``texts`` that ``found`` may name, with their spans, and the others.

    A Bloom filter of bounded size tells them apart, so that most texts that
    are not named never enter the join's shuffle.
    """
    keys = found.select(F.lit(0).cast("long").alias("shard"), F.col("text_hash").alias("hash"))
    blocks = texts.sparkSession.sparkContext.broadcast(bloom_filters(keys).get(0))

    @F.pandas_udf("boolean")
    def may_be_named(hashes: pd.Series) -> pd.Series:
        return pd.Series(may_hold(blocks.value, hashes.to_numpy().view(np.uint64)))

    is_named = may_be_named("text_hash")
    return texts.filter(is_named).join(found, "text_hash", "left"), texts.filter(~is_named)


def _without_repeats(window: int):
    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in (part for batch in batches for part in _batches(batch)):
            row, starts, ends = _span_arrays(rows.column("spans"))
            first = np.searchsorted(row, np.arange(rows.num_rows + 1))
            sizes, removed, repeats, kept = [], [], [], []
            for i, text in enumerate(rows.column("text").cast(pa.binary()).to_pylist()):
                words = text.split()
                own = slice(first[i], first[i + 1])
                sizes.append(len(words))
                if own.start < own.stop:
                    marks = _marked(len(words), starts[own], ends[own] + window - 1)
                    repeats.append([{"start": a, "end": b} for a, b in zip(*(x.tolist() for x in _runs(marks)))])
                    words = [word for word, repeated in zip(words, marks.tolist()) if not repeated]
                else:
                    repeats.append([])
                removed.append(sizes[-1] - len(words))
                kept.append(b" ".join(words))
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(removed, pa.int64()),
                 pa.array(repeats, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))), pa.array(kept, pa.binary()).cast(pa.string())],
                ["doc_id", "n_words", "n_removed", "repeats", "kept"])
    return remove


def without_repeated_passages(documents: DataFrame, window: int = 35) -> DataFrame:
    """Texts without the words of any run of ``window`` words that also starts elsewhere.

    Words are runs of characters other than ASCII white space, compared as they
    are. Every occurrence of a repeated passage goes, and what is left is not
    searched again. Each row is a document of its own, so a repeated row is a
    copy. Returns doc_id, n_words, n_removed, ``repeats`` (the removed spans of
    word numbers) and ``kept``, the other words joined by one space. Null and
    blank texts have no words; an empty table gives no rows. Windows are told
    apart by hashes of 62 bits.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    ranges = (texts.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0) // RANGE_BYTES + 1
    texts = texts.withColumn("text_hash", F.xxhash64("text"))
    block = (window + 1) // 2
    anchors = _recurring(texts, block, ranges, anchored=True)
    # The windows that hold a block start up to window - block words before it.
    around = anchors.withColumn("spans", F.transform("spans", lambda x: F.struct(
        F.greatest(x["start"] - (window - block), F.lit(0)).alias("start"), x["end"].alias("end"))))
    candidates = _split_by(texts, around)[0].filter(F.col("spans").isNotNull())
    named, others = _split_by(texts, _recurring(candidates, window, ranges, anchored=False))
    rows = named.unionByName(others.withColumn("spans", F.lit(None).cast(SPANS))).select("doc_id", "text", "spans")
    return rows.mapInArrow(_without_repeats(window), f"doc_id long, n_words long, n_removed long, repeats {SPANS}, kept string")


def repeated_passages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size of each document before and after, and the hash of its remaining words."""
    return (without_repeated_passages(read_table(spark, data_dir, "documents"))
            .select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256")))
