"""Token ids of a corpus in binary files, with Elias-Fano coded boundaries.

A file holds the ids of consecutive documents in one array. Where each document
ends is a rising sequence of numbers, and so are the document ids themselves.
Elias-Fano coding keeps such a sequence of n numbers up to u in about
2 + log2(u / n) bits each and still finds the i-th without reading the others.

Layout, all numbers little-endian::

    "TOKENEF1"
    7 unsigned 64-bit: documents, documents without id, ids, bytes of an id,
                       least doc_id (two's complement), bytes of the coded doc_ids, bytes of the coded ends
    doc_ids less the least, Elias-Fano coded
    ends of the documents, Elias-Fano coded
    ids, 2 or 4 bytes each

Spark's own text writer puts one file on each row, so the files reach any store
that Spark writes to, under its commit protocol; it ends a file with a newline,
which readers ignore.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightops.llm.tokens import small_slices, text_encoder
from flightops.operators.integrity import total_before

MAGIC = b"TOKENEF1"
HEADER = struct.Struct("<8s7Q")
# Ids after which a file is closed; a longer document has a file of its own.
IDS_PER_FILE = 4_000_000


class EliasFano:
    """A rising sequence of numbers from 0, coded in ``data``.

    The low bits of each number stand side by side. The high parts stand in
    unary: number i sets bit ``high + i``. ``select`` finds set bits through
    the count of those before each 64-byte block, and decodes no others.
    """

    HEAD = struct.Struct("<3Q")

    def __init__(self, data: bytes):
        self.n, self.low_bits, high_bytes = self.HEAD.unpack_from(data)
        at = self.HEAD.size
        self.high = np.frombuffer(data, "u1", high_bytes, at)
        self.low = np.frombuffer(data, "u1", (self.n * self.low_bits + 7) // 8, at + high_bytes)
        ones = np.bitwise_count(np.pad(self.high, (0, -high_bytes % 64))).reshape(-1, 64)
        self.before = np.concatenate([[0], np.cumsum(ones.sum(1, dtype="int64"))])

    @classmethod
    def encode(cls, numbers: np.ndarray) -> bytes:
        n, top = len(numbers), int(numbers[-1]) if len(numbers) else 0
        low_bits = max(0, (top // max(n, 1)).bit_length() - 1)
        numbers = numbers.astype("u8")
        high = np.zeros((top >> low_bits) + n + 1, "u1")
        high[(numbers >> np.uint64(low_bits)).astype("i8") + np.arange(n)] = 1
        low = numbers[:, None] >> np.arange(low_bits, dtype="u8") & np.uint64(1)
        packed = np.packbits(high, bitorder="little").tobytes()
        return cls.HEAD.pack(n, low_bits, len(packed)) + packed + np.packbits(low.astype("u1").ravel(), bitorder="little").tobytes()

    def select(self, first: int, last: int) -> np.ndarray:
        """Numbers ``first`` to ``last`` - 1, from the blocks of high bits that hold them and their own low bits."""
        if not 0 <= first <= last <= self.n:
            raise IndexError(f"{first} to {last} of {self.n}")
        if first == last:
            return np.zeros(0, "u8")
        blocks = np.searchsorted(self.before, [first, last - 1], "right") - 1
        bits = np.unpackbits(self.high[64 * blocks[0] : 64 * blocks[1] + 64], bitorder="little")
        ones = np.flatnonzero(bits)[first - self.before[blocks[0]] : last - self.before[blocks[0]]]
        high = 512 * blocks[0] + ones - np.arange(first, last)
        start, end = first * self.low_bits, last * self.low_bits
        low = np.unpackbits(self.low[start // 8 : (end + 7) // 8], bitorder="little")[start % 8 :][: end - start]
        return (high.astype("u8") << np.uint64(self.low_bits)) + low.reshape(last - first, self.low_bits) @ (
            np.uint64(1) << np.arange(self.low_bits, dtype="u8"))


def encode_file(doc_ids: list[int | None], ids: list[bytes]) -> bytes:
    """A file of documents in ascending order of doc_id, those without one
    first; ``ids`` holds each document's ids as 32-bit numbers."""
    known = [d for d in doc_ids if d is not None]
    least = known[0] if known else 0
    array = np.frombuffer(b"".join(ids), "<u4")
    width = 2 if not len(array) or array.max() < 1 << 16 else 4
    docs = EliasFano.encode(np.array([d - least for d in known], "u8"))
    ends = EliasFano.encode(np.cumsum([len(x) // 4 for x in ids], dtype="u8"))
    head = HEADER.pack(MAGIC, len(doc_ids), len(doc_ids) - len(known), len(array), width, least % (1 << 64), len(docs), len(ends))
    return head + docs + ends + array.astype(f"<u{width}").tobytes()


class TokenFile:
    """The documents of one file, read by their place in it."""

    def __init__(self, data: bytes):
        magic, self.documents, self.without_id, self.n_ids, width, least, docs, ends = HEADER.unpack_from(data)
        if magic != MAGIC:
            raise ValueError("not a token file")
        self.least = least - (1 << 64) * (least >> 63)
        at = HEADER.size
        self.docs, self.ends = EliasFano(data[at : at + docs]), EliasFano(data[at + docs : at + docs + ends])
        self.array = np.frombuffer(data, f"<u{width}", self.n_ids, at + docs + ends)

    def doc_ids(self, first: int, last: int) -> list[int | None]:
        known = self.docs.select(max(first - self.without_id, 0), max(last - self.without_id, 0))
        return [None] * (last - first - len(known)) + [self.least + d for d in known.tolist()]

    def bounds(self, first: int, last: int) -> np.ndarray:
        """Where documents ``first`` to ``last`` - 1 start, and where the last of them ends."""
        ends = self.ends.select(max(first - 1, 0), last).astype("i8")
        return ends if first else np.append(0, ends)

    def ids(self, at: int) -> np.ndarray:
        start, end = self.bounds(at, at + 1)
        return self.array[start:end].astype("<u4")


def write_token_files(documents: DataFrame, tokenizer: str, path: str, end_id: int = 2, ids_per_file: int = IDS_PER_FILE) -> None:
    """Encode every row of ``documents`` (doc_id, text), append ``end_id`` to
    each, and write the ids to files below ``path`` in ascending doc_id order.

    ``tokenizer`` is the path of a ``tokenizers`` file on the workers. A NULL
    text is empty; rows without doc_id come first; repeated ids keep all their
    rows, ordered by text. The texts are dealt out in ranges of doc_id and
    encoded after that, so each is encoded once.
    """
    end = int(end_id).to_bytes(4, "little")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, docs, ids, size = text_encoder(tokenizer), [], [], 0
        for part in (part for batch in batches for part in small_slices(batch)):
            for doc_id, found in zip(part["doc_id"].to_pylist(), encoder.encode(part["text"])):
                if docs and size + len(found) // 4 + 1 > ids_per_file:
                    yield pa.RecordBatch.from_pydict({"file": [encode_file(docs, ids)]})
                    docs, ids, size = [], [], 0
                docs.append(doc_id)
                ids.append(found + end)
                size += len(found) // 4 + 1
        if docs:
            yield pa.RecordBatch.from_pydict({"file": [encode_file(docs, ids)]})

    texts = documents.select(F.col("doc_id").cast("bigint"), F.coalesce("text", F.lit("")).alias("text"))
    ordered = texts.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    files = ordered.mapInArrow(pack, "file binary").select(F.col("file").cast("string").alias("value"))
    files.write.option("maxRecordsPerFile", 1).text(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The documents in the files below ``path``: doc_id, start (ids of all
    documents before it), n_tokens, ids_crc32 and ids (little-endian unsigned
    32-bit).

    Spark numbers a file by the task that wrote it and by its turn in the task,
    so these two give the order of the files.
    """
    place = [F.regexp_extract("path", r"part-(\d+)-.*-c(\d+)\.txt", k).cast("bigint").alias(c) for k, c in ((1, "_task"), (2, "_turn"))]
    files = spark.read.format("binaryFile").load(path).select(*place, "content")
    # The third number of the header, turned round for conv(), counts the ids.
    count = F.concat(*(F.hex(F.substring("content", 8 * 3 + 8 - k, 1)) for k in range(8)))
    heads = files.select("_task", "_turn", F.conv(count, 16, 10).cast("bigint").alias("_ids"))
    starts = total_before(heads, "_start", ["_task", "_turn"], F.col("_ids")).drop("_ids")

    def unpack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for task, turn, data in batch.itertuples(index=False):
                file = TokenFile(data)
                for at in range(0, file.documents, 1000):
                    last = min(at + 1000, file.documents)
                    bounds = file.bounds(at, last)
                    yield pd.DataFrame({
                        "doc_id": [None if d is None else str(d) for d in file.doc_ids(at, last)], "_task": task, "_turn": turn,
                        "_before": bounds[:-1], "n_tokens": np.diff(bounds),
                        "ids": [file.array[a:b].astype("<u4").tobytes() for a, b in zip(bounds, bounds[1:])]})

    found = files.mapInPandas(unpack, "doc_id string, _task bigint, _turn bigint, _before bigint, n_tokens bigint, ids binary")
    # The checksum is taken before the join, which then needs no ids if the caller doesn't.
    found = found.withColumns({"doc_id": F.col("doc_id").cast("bigint"), "ids_crc32": F.crc32("ids")})
    return found.join(starts, ["_task", "_turn"]).select(
        "doc_id", (F.col("_start") + F.col("_before")).alias("start"), "n_tokens", "ids_crc32", "ids")
