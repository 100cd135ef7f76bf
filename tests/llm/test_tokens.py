"""Encoding, packing and token files against the tokenizer itself. All texts are made up."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from flightops.llm.packing import pack_documents, piece_lengths
from flightops.llm.token_files import EliasFano, TokenFile, encode_file, read_token_files, write_token_files
from flightops.llm.tokens import TextEncoder, small_slices, tokenizer_path

SCHEMA = "doc_id bigint, text string, start string"
ROWS = [(7, "Two birds,\nthree  nests.", "x"), (2, "", "x"), (5, None, None), (9, "word " * 3000, ""), (None, "No id", ""), (-4, "é 日本 12!", "")]


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def encoder(request):
    return TextEncoder(tokenizer_path(request.param))


def test_cut_texts_encode_as_whole_ones(encoder):
    rng = random.Random(1)
    parts = ["a", "the", " ", "\n", "\t", ".", ",", "!!", "é", "é", "́", "\xa0", "ß", "İ", "Σ", "'s", "12", "%%", "<|endoftext|>", "日本", "\u0958", "\x01", ";", "\r", "😀", "Ab"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(14))) for _ in range(5000)]
    whole = [np.array(encoder.tokenizer.encode(t, add_special_tokens=False).ids, "<u4").tobytes() for t in texts]
    assert encoder.encode(pa.array(texts)) == whole
    assert encoder.encode(pa.array([], pa.string())) == []


def test_slices_hold_all_rows_in_order():
    texts = ["a" * n for n in (3, 0, 50, 1, 1, 8, 0)]
    batch = pa.record_batch({"text": pa.array(texts)})
    parts = [p["text"].to_pylist() for p in small_slices(batch, 10)]
    assert sum(parts, []) == texts and len(parts) > 2
    assert list(small_slices(batch.slice(0, 0))) == []


def ids_of(name, text, end):
    ids = TextEncoder(tokenizer_path(name)).tokenizer.encode(text or "", add_special_tokens=False).ids
    return np.array([*ids, end], "<u4").tobytes()


def test_pieces_are_powers_of_two_and_hold_every_id_once(spark):
    assert piece_lengths(4096 + 11, 2048) == [2048, 2048, 8, 2, 1]
    path = tokenizer_path("word_bpe_49k.json")
    found = pack_documents(spark.createDataFrame(ROWS, SCHEMA), path).collect()
    assert len({r["sequence_id"] for r in found}) == len(found)
    for doc_id, text, _ in ROWS:
        pieces = sorted((r for r in found if r["doc_id"] == doc_id), key=lambda r: r["start"])
        assert b"".join(bytes(r["ids"]) for r in pieces) == ids_of("word_bpe_49k.json", text, 1)
        assert all(r["length"] & (r["length"] - 1) == 0 and r["length"] <= 2048 and r["offset"] == 0 for r in pieces)
    assert pack_documents(spark.createDataFrame([], SCHEMA), path).count() == 0
    with pytest.raises(ValueError):
        pack_documents(spark.createDataFrame(ROWS, SCHEMA), path, longest=100)


@pytest.mark.parametrize("numbers", [[], [0], [5], [0, 0, 0], [3, 3, 9, 10**12], list(range(0, 9000, 7)), [2**40] * 700])
def test_elias_fano_round_trip(numbers):
    coded = EliasFano(EliasFano.encode(np.array(numbers, "u8")))
    assert coded.select(0, len(numbers)).tolist() == numbers
    assert [coded.select(i, i + 1).tolist() for i in range(len(numbers))] == [[n] for n in numbers]
    for first in range(0, len(numbers), 97):
        assert coded.select(first, min(first + 600, len(numbers))).tolist() == numbers[first : first + 600]
    with pytest.raises(IndexError):
        coded.select(0, len(numbers) + 1)


def test_a_file_finds_single_documents():
    docs = [np.arange(n, dtype="<u4") for n in (3, 0, 70_000)]
    file = TokenFile(encode_file([None, -5, 8], [d.tobytes() for d in docs]))
    assert file.doc_ids(0, 3) == [None, -5, 8] and file.doc_ids(1, 2) == [-5] and file.doc_ids(0, 1) == [None]
    assert file.bounds(0, 3).tolist() == [0, 3, 3, 70_003] and file.bounds(2, 3).tolist() == [3, 70_003]
    assert all((file.ids(i) == d).all() for i, d in enumerate(docs))


def test_written_files_read_back_in_order(spark, tmp_path):
    path = str(tmp_path / "tokens")
    write_token_files(spark.createDataFrame([*ROWS, ROWS[0]], SCHEMA), tokenizer_path("byte_bpe_50k.json"), path, ids_per_file=40)
    found = sorted(read_token_files(spark, path).collect(), key=lambda r: r["start"])
    expected = sorted([*ROWS, ROWS[0]], key=lambda r: (r[0] is not None, r[0] or 0))
    assert [r["doc_id"] for r in found] == [r[0] for r in expected]
    start = 0
    for row, (_, text, _) in zip(found, expected):
        ids = ids_of("byte_bpe_50k.json", text, 2)
        assert (row["start"], row["n_tokens"], row["ids_crc32"], bytes(row["ids"])) == (start, len(ids) // 4, zlib.crc32(ids), ids)
        start += len(ids) // 4
