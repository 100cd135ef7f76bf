"""The stages of the corpus pipeline on made-up documents: NULLs, repeated rows,
columns with the names that the operators use, and an empty table."""

import random
from collections import Counter

import pytest

import corpus_pipeline as pipeline

from .test_texts import near_copies, prose

# Every name after the first three is one that some operator gives a column of its own.
SCHEMA = "doc_id bigint, text string, source string, n_chars int, size string, n_words string, kept string, target string, copies string, n_removed string, clean_text string, n_links string"
CLASH = ("own",) * 8


def documents(spark, rows):
    return spark.createDataFrame([(i, text, source, None if text is None else len(text), *CLASH) for i, text, source in rows], SCHEMA)


def checked(found, docs):
    """The rows of a stage that keeps the columns of its documents."""
    assert found.schema.simpleString() == docs.schema.simpleString()
    rows = found.collect()
    assert all(tuple(r)[4:] == CLASH and r["n_chars"] == (None if r["text"] is None else len(r["text"])) for r in rows)
    return Counter((r["doc_id"], r["text"]) for r in rows)


@pytest.mark.parametrize("name, stage", pipeline.STAGES)
def test_stages_take_an_empty_table(spark, name, stage):
    docs = documents(spark, [])
    found = stage(spark, docs, "")
    assert found.count() == 0 and (name == "packing" or found.columns == docs.columns)


def test_bad_documents_go(spark):
    good = prose(random.Random(1), 60)
    docs = documents(spark, [(1, good, "a"), (1, good, "a"), (2, "too short", "a"), (3, None, None), (None, good + " more", None), (4, "again and again " * 30, "a")])
    assert checked(pipeline.keep_good_documents(spark, docs, ""), docs) == {(1, good): 2, (None, good + " more"): 1}


def test_repeated_blocks_go(spark):
    rng = random.Random(2)
    block = prose(rng, 12) + "\n" + prose(rng, 12)
    first, second = prose(rng, 20) + "\n" + block, block + "\n" + prose(rng, 20)
    docs = documents(spark, [(1, first, "a"), (2, second, "a"), (3, block, "a"), (4, None, None), (5, "", "a")])
    assert checked(pipeline.drop_repeated_lines(spark, docs, ""), docs) == {(1, first): 1, (2, second.split("\n")[2]): 1, (4, None): 1, (5, ""): 1}


def test_one_row_of_each_class_stays(spark):
    pages = [list(page) for page in zip(*[near_copies(random.Random(3), 3, 4, 120, 3)] * 4)]
    rows = [(10 * k + at, text, "a") for k, page in enumerate(pages) for at, text in enumerate(page)]
    rows += [rows[0], rows[0], (None, pages[1][0], None), (70, None, None), (71, None, None), (72, "", "a")]
    docs = documents(spark, rows)
    found = checked(pipeline.drop_near_duplicates(spark, docs, ""), docs)
    assert sum(found.values()) == 6 and {(70, None), (71, None), (72, "")} <= set(found)
    assert all(sum(n for (_, text), n in found.items() if text in page) == 1 for page in pages)


def test_mixing_repeats_and_drops_whole_documents(spark):
    rng = random.Random(4)
    rows = [(i, prose(rng, 20), "ab"[i % 2]) for i in range(60)] + [(100, None, None), (101, "", "a")]
    docs = documents(spark, rows)
    found = checked(pipeline.mix(spark, docs, ""), docs)
    words = Counter()
    for (doc_id, text), n in found.items():
        assert (doc_id, text) in {row[:2] for row in rows} and n <= 3
        words["ab"[doc_id % 2] if text else None] += n * len((text or "").split())
    assert abs(words["a"] / (words["a"] + words["b"]) - 5 / 7) < 0.05


def test_all_tokens_are_packed(spark):
    docs = documents(spark, [(1, "two birds", "a"), (1, "two birds", "a"), (2, None, None), (3, "word " * 3000, "a")])
    found = pipeline.pack(spark, docs, "").collect()
    assert Counter(r["doc_id"] for r in found if r["start"] == 0) == {1: 2, 2: 1, 3: 1}
    assert all(r["length"] & (r["length"] - 1) == 0 for r in found)
    assert sum(r["length"] for r in found) == 3 + 3 + 1 + 3001
