"""Token counts of whole texts with a SentencePiece model.

Texts are encoded in batches of about equal bytes inside Arrow functions, and
only the counts leave them. Long texts are cut where no piece can cross: before
a space that follows another character. The space itself is left out, because
the encoder puts one before every text it is given.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.sources.tables import read_table

CHUNK_CHARS, BATCH_BYTES = 20_000, 1_000_000
SPACES = (" ", "▁")


@lru_cache(maxsize=1)
def _encoder(model: bytes):
    from sentencepiece import SentencePieceProcessor

    return SentencePieceProcessor(model_proto=model)


def cuts_are_safe(model: bytes) -> bool:
    """Whether counts of the parts add up: the model puts a space before each
    text, changes no characters, and no piece holds a space after another
    character."""
    encoder = _encoder(model)
    pieces = (encoder.id_to_piece(i) for i in range(encoder.get_piece_size()))
    return (encoder.encode("a b", out_type=str) == encoder.encode("a", out_type=str) + encoder.encode("b", out_type=str)
            and encoder.encode("a  b") == encoder.encode("a") + encoder.encode(" b")
            and all(SPACES[1] not in piece.lstrip(SPACES[1]) for piece in pieces))


def safe_parts(text: str, chars: int = CHUNK_CHARS) -> Iterator[str]:
    """``text`` in parts of about ``chars`` characters, longer where no cut is safe."""
    start = 0
    while len(text) - start > chars:
        cut = text.find(" ", start + chars)
        while cut > 0 and text[cut - 1] in SPACES:
            cut = text.find(" ", cut + 1)
        if cut < 0:
            break
        yield text[start:cut]
        start = cut + 1
    yield text[start:]


def _counter(model: bytes, cut: bool):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(model)
        for batch in batches:
            counts = [0] * batch.num_rows
            parts, rows, size = [], [], 0

            def flush() -> None:
                for row, ids in zip(rows, encoder.encode(parts, num_threads=1)):
                    counts[row] += len(ids)

            for row, text in enumerate(batch.column("text")):
                text = text.as_py() or ""
                for part in safe_parts(text) if cut else (text,):
                    parts.append(part)
                    rows.append(row)
                    size += len(part.encode("utf-8", "replace"))
                    if size >= BATCH_BYTES:
                        flush()
                        parts, rows, size = [], [], 0
            if parts:
                flush()
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("n_bytes"), pa.array(counts, pa.int64())],
                                             ["doc_id", "n_bytes", "n_tokens"])
    return count


def token_counts(documents: DataFrame, model_path: str, limit: int = 4096) -> DataFrame:
    """doc_id, n_bytes (UTF-8), n_tokens and over_limit (more than ``limit``) per row.

    ``model_path`` is a SentencePiece model on the machine that starts the job;
    its content, under a megabyte as a rule, travels with the tasks. No tokens
    are added for the begin or end of a text, and texts are neither cut nor
    padded. Null texts count as empty. Repeated rows and null ids are kept.
    """
    with open(model_path, "rb") as file:
        model = file.read()
    rows = documents.select(F.col("doc_id").cast("long"), F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), "text")
    counted = rows.mapInArrow(_counter(model, cuts_are_safe(model)), "doc_id long, n_bytes long, n_tokens long")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def model_file() -> str:
    """The SentencePiece model in the folder ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def token_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return token_counts(read_table(spark, data_dir, "documents"), model_file())
