"""Aligned tokens against plain Python, byte by byte. All texts are made up."""

import os
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from flightops.llm import token_alignment
from flightops.llm.token_alignment import align_tokens, byte_level_encoder, coalesce, sentence_piece_encoder, with_link_counts
from flightops.llm.tokens import tokenizer_path

PARTS = ["a", "The", "word", " ", " ", " ", "\n", "\t", ".", ",", "'s", "é", "日本", "12", "😀", "́", "\x00", "</s>", "<0x41>", "<|endoftext|>", "\xa0", "ing"]
SCHEMA = "doc_id bigint, text string, links string, groups int"


@pytest.fixture(scope="module")
def paths():
    return tokenizer_path("byte_bpe_50k.json"), tokenizer_path("piece_bpe_32k.model")


def made_up(n):
    rng = random.Random(5)
    return ["".join(rng.choices(PARTS, k=rng.randrange(1, 25))) for _ in range(n)]


def test_words_encode_as_whole_texts(paths):
    one, two = byte_level_encoder(paths[0]), sentence_piece_encoder(paths[1])
    a, b = Tokenizer.from_file(paths[0]), SentencePieceProcessor(model_file=paths[1])
    a.encode_special_tokens = True
    assert two.cuts
    for text in made_up(3000):
        assert one.ids(text).tolist() == a.encode(" " + text, add_special_tokens=False).ids
        assert two.ids(text).tolist() == b.encode(text)


def test_texts_that_a_tokenizer_alters_have_no_tokens(paths):
    assert sentence_piece_encoder(paths[1]).ids("a ▁ b") is None
    assert byte_level_encoder(paths[0]).ids("a ▁ b") is not None


def test_each_word_of_many_texts_is_encoded_once(paths, monkeypatch):
    aligner = token_alignment.WordAligner(byte_level_encoder(paths[0]), sentence_piece_encoder(paths[1]))
    seen = []
    for side in (aligner.one, aligner.two):
        monkeypatch.setattr(side, "encode", lambda words, encode=side.encode: seen.append(sorted(words)) or encode(words))
    texts = [f"the word{at % 3} here\n\nand the word{at % 2}\nthere" for at in range(50)]
    rows = list(aligner.align(texts)) + list(aligner.align(texts))
    words = sorted({" the", *(f" word{x}" for x in range(2)), " word2", "\n", "there", " here\n\nand"})
    assert seen == [words, words]
    assert len(rows) == 100 and all(len(row[4].split(";")) == row[2] > 0 for row in rows)


def test_intervals_with_gaps_and_overlaps():
    # A covers 0-4, 4-6, 9-10; B covers 0-2, 2-6, 7-8, 9-10.
    group, a, b = coalesce(np.array([0, 4, 9]), np.array([4, 6, 10]), np.array([0, 2, 7, 9]), np.array([2, 6, 8, 10]))
    assert group.tolist() == [0, 0, 2, 0, 0, 1, 2]
    assert list(zip(a, b)) == [(0, 0), (0, 1), (1, 1), (2, 3)]
    assert [len(x) for x in coalesce(*[np.zeros(0, "i8")] * 4)] == [0, 0, 0]


def by_hand(text, a, b, token_bytes):
    """Groups and links of a text from the token that covers each of its bytes."""
    ids = a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)
    cover = [[at for at, i in enumerate(side) for _ in range(len(token_bytes[k][i]))] for k, side in enumerate(ids)]
    links = sorted(set(zip(*cover)))
    groups, held = [], (set(), set())
    for place, pair in enumerate(zip(*cover)):
        for side, at in zip(held, pair):
            side.add(at)
        if all(place + 1 == len(c) or c[place + 1] != c[place] for c in cover):
            groups.append("|".join(",".join(str(ids[k][at]) for at in sorted(held[k])) for k in (0, 1)))
            held = (set(), set())
    return len(ids[0]), len(ids[1]), ";".join(groups), [(ids[0][x], ids[1][y]) for x, y in links]


@pytest.mark.parametrize("frequent", [3, 100_000])
def test_alignment_equals_a_walk_over_the_bytes(spark, paths, monkeypatch, frequent):
    monkeypatch.setattr(token_alignment, "FREQUENT", frequent)
    texts = [*made_up(60), "the same", "the same", "word " * 4000]
    rows = [(i, t, "clash", 0) for i, t in enumerate(texts)] + [(500, None, "", 0), (501, "", "", 0), (502, "odd ▁", "", 0), (None, "no id", "", 0), (1, "again 1", "", 0)]
    a, b = Tokenizer.from_file(paths[0]), SentencePieceProcessor(model_file=paths[1])
    a.encode_special_tokens = True
    token_bytes = byte_level_encoder(paths[0]).token_bytes, sentence_piece_encoder(paths[1]).token_bytes
    plain = [by_hand(t, a, b, token_bytes) if t and "▁" not in t else (0, 0, "", []) for _, t, _, _ in rows]
    count = Counter(link for *_, links in plain for link in links)
    highest = {}
    for (_, y), n in count.items():
        highest[y] = max(n, highest.get(y, 0))
    expected = Counter(
        (row[0], n_a, n_b, len(groups.split(";")) if groups else 0, groups, len(links),
         sum(count[x] == highest[x[1]] for x in links), sum(count[x] for x in links)) for row, (n_a, n_b, groups, links) in zip(rows, plain))
    found = with_link_counts(align_tokens(spark.createDataFrame(rows, SCHEMA).repartition(3), *paths))
    assert Counter(map(tuple, found.select("doc_id", "n_a", "n_b", "n_groups", "groups", "n_links", "n_best", "count_sum").collect())) == expected


def test_no_documents(spark, paths):
    assert with_link_counts(align_tokens(spark.createDataFrame([], SCHEMA), *paths)).count() == 0
