"""Passages that repeat in or across documents, by content-defined chunking.

A gear hash rolls over the bytes of a text; each value depends on the last 16
bytes alone. A text is cut where the hash is least among 64 neighbouring
places, at the next blank. So the cuts in a passage depend on the passage, and
text put in before it moves none of them. No chunk is longer than 64 bytes and
a word, hence a passage of 50 words always holds whole chunks of 20 words and
more. Equal chunks are found by their digest, and runs of them make a passage.
"""

from __future__ import annotations

from collections.abc import Iterator
from random import Random

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flightops.sources import written

GEAR = np.array([Random(byte).getrandbits(32) for byte in range(256)], "u4")
BLANK = np.isin(np.arange(256), [32, *range(9, 14)])
REACH = 64


def gear_hash(data: np.ndarray) -> np.ndarray:
    """At each byte the sum of the gear numbers of the last 16 bytes, each
    shifted by its distance; built up from spans of 1, 2, 4 and 8 bytes."""
    rolled = GEAR[data]
    for span in (1, 2, 4, 8):
        longer = rolled.copy()
        longer[span:] += rolled[:-span] << np.uint32(span)
        rolled = longer
    return rolled


def _over_reach(values: np.ndarray, pick: np.ufunc) -> np.ndarray:
    """``pick`` of each ``REACH`` neighbouring values."""
    span = 1
    while span < REACH:
        values, span = pick(values[:-span], values[span:]), 2 * span
    return values


def cut(data: np.ndarray) -> np.ndarray:
    """Where the chunks of a text's bytes start, and its end."""
    ends = np.array([0, len(data)])
    if len(data) < 2 * REACH:
        return ends
    rolled = gear_hash(data)
    least = _over_reach(rolled, np.minimum)
    # A place is a cut if it is the least of any span of neighbours around it.
    around = np.pad(least, REACH - 1)
    places = np.flatnonzero(rolled == _over_reach(around, np.maximum))
    blanks = np.append(np.flatnonzero(BLANK[data]), len(data))
    after = blanks[np.searchsorted(blanks, places)]
    for _ in range(3):  # text without blanks is cut between characters
        places += data[np.minimum(places, len(data) - 1)] >> 6 == 2
    return np.unique(np.concatenate([ends, np.where(after - places > REACH, np.minimum(places, len(data)), after)]))


def chunk_rows(doc_id: int | None, text: str) -> pd.DataFrame:
    """One row per chunk of a text: its number, the characters and words before
    its start and its end, and its digest."""
    raw = text.encode("utf-8", "surrogatepass")
    data = np.frombuffer(raw, "u1")
    at = cut(data)
    blank = BLANK[data]
    starts = ~blank
    starts[1:] &= blank[:-1]
    before = lambda marks: np.concatenate([[0], np.cumsum(marks)])[at]
    chars, words = before(data >> 6 != 2), before(starts)
    spans = at.tolist()
    digests = np.array([xxhash.xxh3_64_intdigest(raw[a:b]) for a, b in zip(spans, spans[1:])], "u8").view("i8")
    return pd.DataFrame({"doc_id": doc_id, "chunk": np.arange(len(digests)), "start": chars[:-1], "end": chars[1:],
                         "_word": words[:-1], "_words": words[1:], "digest": digests})


def _chunks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for at in range(0, len(batch), 256):
            part = batch.iloc[at : at + 256]
            yield pd.concat([chunk_rows(*row) for row in zip(part["doc_id"], part["text"])])


def repeated_passages(documents: DataFrame, least_words: int = 20) -> DataFrame:
    """Passages of ``documents`` (doc_id, text) that occur twice or more, in
    several documents or in one.

    Returns one row per occurrence: doc_id, start and end in characters,
    n_words, first_doc_id (the least doc_id with a part of it) and removed:
    false for the first occurrence in order of doc_id and place, which stays.
    A passage is a run of chunks that all occur elsewhere too, with
    ``least_words`` words or more.

    NULL and empty texts and rows without doc_id have no passages; rows that
    repeat a doc_id count as one document. Other columns are ignored.
    """
    texts = documents.where(F.col("doc_id").isNotNull() & (F.col("text") != "")).select(F.col("doc_id").cast("bigint"), "text")
    chunks = texts.mapInPandas(_chunks, "doc_id bigint, chunk int, start int, end int, _word int, _words int, digest bigint")
    # Written out, so that the join can split a digest that many documents share.
    place = F.struct("doc_id", "chunk")
    shared = written(
        chunks.groupBy("digest").agg(F.min(place).alias("_first"), F.max(place).alias("_last"))
        .where(F.col("_first") != F.col("_last")).drop("_last"), "shared-chunks")
    found = chunks.join(shared, "digest").withColumns({"removed": place != F.col("_first"), "first_doc_id": F.col("_first.doc_id")}).drop("digest", "_first")
    order = Window.partitionBy("doc_id", "removed").orderBy("chunk")
    runs = found.withColumn("_run", F.col("chunk") - F.dense_rank().over(order)).groupBy("doc_id", "removed", "_run").agg(
        F.min("start").alias("start"), F.max("end").alias("end"), F.min("first_doc_id").alias("first_doc_id"),
        (F.max("_words") - F.min("_word")).cast("bigint").alias("n_words"))
    return runs.where(F.col("n_words") >= least_words).select("doc_id", "start", "end", "n_words", "first_doc_id", "removed")
