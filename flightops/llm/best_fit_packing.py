"""Packing documents whole into training sequences, by sums of squares.

A document longer than a sequence is cut into full ones and a rest; nothing
else is cut. Every piece goes to the open sequence after which the squares of
the numbers of open sequences, counted for each room left, add up to least; a new
sequence opens when none has room. This keeps the rooms spread out, so that a
later piece often fills a sequence to the end.

Each task packs its own documents, a few million tokens at a time. What is
left in sequences with room at its end is packed again together with that of
other tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightops.llm.tokens import small_slices, text_encoder
from flightops.sources import written

# Tokens that are packed at a time.
POOL_TOKENS = 6_000_000
COLUMNS = "doc_id bigint, piece int, start bigint, length bigint, ids binary, _sequence bigint, offset bigint"
PIECES = pa.schema([("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()),
                    ("ids", pa.binary()), ("_sequence", pa.int64()), ("offset", pa.int64())])


def pack(lengths: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Place pieces of 1 to ``size`` tokens, longest first: the sequence of
    each, numbered from 0, and where it starts there."""
    room_of = np.zeros(size + 1, "i8")  # open sequences by the room they have left
    open_: list[list[int]] = [[] for _ in range(size + 1)]
    sequence, offset, used = np.empty(len(lengths), "i8"), np.empty(len(lengths), "i8"), 0
    for at in np.argsort(-lengths, kind="stable").tolist():
        n = int(lengths[at])
        rooms = np.flatnonzero(room_of[n:]) + n
        rooms = rooms if len(rooms) else np.array([size])  # none has room: open another
        left = rooms - n
        # What taking one sequence out of ``rooms`` and putting it under ``left`` adds to the sum of squares.
        change = np.where(left > 0, 1 + 2 * room_of[left], 0) - 2 * room_of[rooms]
        room = int(rooms[change.argmin()])
        if room == size:
            number, used = used, used + 1
        else:
            number = open_[room].pop()
            room_of[room] -= 1
        sequence[at], offset[at] = number, size - room
        room_of[room - n] += 1
        open_[room - n].append(number)
    return sequence, offset


def emptiest(sequence: np.ndarray, lengths: np.ndarray, size: int, most_tokens: int) -> np.ndarray:
    """Which pieces lie in sequences with room: those with most room first, up
    to ``most_tokens`` altogether."""
    total = np.bincount(sequence, lengths)
    order = np.argsort(total, kind="stable")
    chosen = np.zeros(len(total), bool)
    chosen[order] = np.cumsum(total[order]) <= most_tokens
    return (chosen & (total < size))[sequence]


def _batches(rows: list[tuple]) -> Iterator[pa.RecordBatch]:
    for at in range(0, len(rows), 1000):
        yield pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*rows[at : at + 1000]), PIECES.types)], schema=PIECES)


def pack_best_fit(documents: DataFrame, tokenizer: str, size: int = 4096, end_id: int = 1) -> DataFrame:
    """Pack the tokens of every row of ``documents`` (doc_id, text) into
    sequences of at most ``size``.

    ``tokenizer`` is the path of a ``tokenizers`` file on the workers. ``end_id``
    follows each document's ids. Returns one row per piece: doc_id, piece (its
    number in the document from 0), start (ids of the document before it),
    length, ids (little-endian unsigned 32-bit), sequence_id, and offset, its
    place in the sequence, without gaps from 0.

    A NULL or empty text is one piece with the end id; a NULL doc_id stays NULL;
    repeated rows are packed each. Other columns are ignored. A task holds
    the pieces it packs at a time, and only those of sequences with room are shuffled.
    """
    end = int(end_id).to_bytes(4, "little")

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Numbered sequences; those with room wait for more pieces and come last, without a number."""
        encoder, waiting, tokens, used = text_encoder(tokenizer), [], 0, 0

        def packed(most_waiting: int) -> list[tuple]:
            nonlocal waiting, tokens, used
            lengths = np.array([row[3] for row in waiting])
            sequence, offset = pack(lengths, size)
            waits = emptiest(sequence, lengths, size, most_waiting)
            done = [(*row, number + used, at) for row, number, at, wait in zip(waiting, sequence.tolist(), offset.tolist(), waits) if not wait]
            waiting = [row for row, wait in zip(waiting, waits) if wait]
            tokens, used = int(lengths[waits].sum()), used + len(lengths)
            return done

        for part in (part for batch in batches for part in small_slices(batch)):
            for doc_id, ids in zip(part["doc_id"].to_pylist(), encoder.encode(part["text"])):
                ids += end
                for piece, at in enumerate(range(0, len(ids), 4 * size)):
                    cut = ids[at : at + 4 * size]
                    waiting.append((doc_id, piece, at // 4, len(cut) // 4, cut))
                tokens += len(ids) // 4
            if tokens > POOL_TOKENS:
                yield from _batches(packed(POOL_TOKENS // 2))
        yield from _batches(packed(POOL_TOKENS))
        yield from _batches([(*row, None, None) for row in waiting])

    def fill_again(rows: pd.DataFrame) -> pd.DataFrame:
        sequence, offset = pack(rows["length"].to_numpy(), size)
        # Below zero, so that no number is given twice.
        return rows.drop(columns="_group").assign(_sequence=-1 - rows["_group"] * (1 << 32) - sequence, offset=offset)

    texts = documents.select(F.col("doc_id").cast("bigint"), F.coalesce("text", F.lit("")).alias("text"))
    task = F.call_function("shiftleft", F.spark_partition_id().cast("bigint"), F.lit(32))
    first = written(texts.mapInArrow(fill, COLUMNS).withColumns(
        {"_sequence": task + F.col("_sequence"), "_row": F.monotonically_increasing_id()}), "packed", compression="zstd")
    left = first.where(F.col("_sequence").isNull())
    groups = int(left.agg(F.sum("length")).first()[0] or 0) // POOL_TOKENS + 1
    again = left.withColumn("_group", F.col("_row") % groups).drop("_row").groupBy("_group").applyInPandas(fill_again, COLUMNS)
    return first.where(F.col("_sequence").isNotNull()).drop("_row").unionByName(again).select(
        "doc_id", "piece", "start", "length", "ids", F.col("_sequence").alias("sequence_id"), "offset")
