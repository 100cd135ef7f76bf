"""Packing documents into training sequences of power-of-two lengths.

Every document is cut into pieces whose lengths are powers of two: as many of
the longest allowed length as fit, then the binary digits of what is left, in
falling order. Each piece is a sequence of its own, so no sequence crosses
documents and none needs padding; a training batch takes sequences of one
length, which ``length`` buckets.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightops.llm.tokens import small_slices, text_encoder

PIECE_COLUMNS = "doc_id bigint, start bigint, length bigint, ids binary, doc_tokens bigint"
PIECES = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary()), ("doc_tokens", pa.int64())])


def piece_lengths(n: int, longest: int) -> list[int]:
    """``n`` as a sum of powers of two up to ``longest``, in falling order."""
    rest = n % longest
    return [longest] * (n // longest) + [1 << k for k in reversed(range(rest.bit_length())) if rest >> k & 1]


def pack_documents(documents: DataFrame, tokenizer: str, longest: int = 2048, end_id: int = 1) -> DataFrame:
    """Cut the tokens of every row of ``documents`` (doc_id, text) into sequences.

    ``tokenizer`` is the path of a ``tokenizers`` file on the workers,
    ``longest`` a power of two. ``end_id`` follows each document's ids. Returns
    one row per piece: doc_id, start (ids of its document before it), length,
    ids (little-endian unsigned 32-bit), doc_tokens, sequence_id (unique) and
    offset (0: a sequence holds one piece).

    A NULL or empty text is one piece with the end id; a NULL doc_id stays
    NULL; repeated rows are packed each. Other columns are ignored. No shuffle
    takes place, and a task holds one batch of texts and the ids of a few of them.
    """
    if longest < 1 or longest & (longest - 1):
        raise ValueError(f"longest must be a power of two, not {longest}")
    end = int(end_id).to_bytes(4, "little")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(tokenizer)
        for part in (part for batch in batches for part in small_slices(batch)):
            rows = []
            for doc_id, ids in zip(part["doc_id"].to_pylist(), encoder.encode(part["text"])):
                ids, start = ids + end, 0
                n = len(ids) // 4
                for length in piece_lengths(n, longest):
                    rows.append((doc_id, start, length, ids[4 * start : 4 * (start + length)], n))
                    start += length
            yield pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*rows), PIECES.types)], schema=PIECES)

    texts = documents.select(F.col("doc_id").cast("bigint"), F.coalesce("text", F.lit("")).alias("text"))
    return texts.mapInArrow(cut, PIECE_COLUMNS).select(
        "*", F.monotonically_increasing_id().alias("sequence_id"), F.lit(0).cast("bigint").alias("offset")
    )
