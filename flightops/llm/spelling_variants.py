"""Spelling variants: words that differ from a more frequent one by one letter.

Words are compared through their bigrams, rarest first. The gram prefix of a
word is its three rarest bigrams. Two of them that share no letter are its
pivots: one changed letter spoils one of them at most. So of two near words, the
one whose prefix ends with the rarer bigram has a pivot in the prefix of the
other. An untouched pivot also has equal text on one side: before it if the
letter changed behind it, after it if the letter changed in front. This limits
where the pivot may stand, and is the key of the index. What meets there is
verified by edit distance.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightops.sources import written

LETTERS = "A-Za-zÀ-ÿ"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# The bigrams that one changed letter can spoil, and one more.
PREFIX = 3
# Words of one key that are compared in one task, about.
SLOT_WORDS = 2_000
MOST_SPLIT_KEYS = 5_000

# A gram in order of rarity: its rank, and its place in the word.
Gram = tuple[int, int]


def corpus_words(documents: DataFrame, drop_letter: int | None = None, least_length: int = 6) -> DataFrame:
    """The words of all texts: word and n, how often it occurs.

    A word is an unbroken run of Latin letters, compared with A to Z in lower
    case, of ``least_length`` letters or more. With ``drop_letter``, a run of a
    document loses a letter if that number divides the CRC-32 of
    ``<doc_id>:<run>``: letter number CRC-32 modulo length. It makes typing
    errors to test with. NULL texts have no words; a NULL doc_id is written as nothing.
    """
    runs = F.regexp_extract_all("text", F.lit(f"[{LETTERS}]{{{least_length},}}"), F.lit(0))
    held = documents.select("doc_id", F.explode(runs).alias("word")).withColumn("word", F.translate("word", UPPER, UPPER.lower()))
    if drop_letter:
        code = F.crc32(F.concat(F.coalesce(F.col("doc_id").cast("string"), F.lit("")), F.lit(":"), "word").cast("binary"))
        at = (F.col("_code") % F.char_length("word")).cast("int")
        cut = F.concat(F.substring("word", F.lit(1), at), F.substring("word", at + 2, F.char_length("word")))
        held = held.withColumn("_code", code).withColumn("word", F.when(F.col("_code") % drop_letter == 0, cut).otherwise(F.col("word")))
    return held.groupBy("word").agg(F.count(F.lit(1)).alias("n")).where(F.char_length("word") >= least_length)


def pivots(prefix: list[Gram]) -> tuple[int, int]:
    """The places of the two grams of ``prefix`` that share no letter and have the
    least ranks together, by dynamic programming over the places."""
    at = sorted(prefix, key=lambda gram: gram[1])
    first, best, ready = None, None, 0  # the rarest gram that ends before this one; the best two so far
    for rank, place in at:
        while at[ready][1] <= place - 2:
            first, ready = min(first or at[ready], at[ready]), ready + 1
        if first and (best is None or (first[0] + rank) < best[0]):
            best = (first[0] + rank, first[1], place)
    return best[1], best[2]


def gram_prefix(word: str, ranks: dict[str, int]) -> list[Gram]:
    """The rarest grams of a word, with all places of the last of them."""
    grams = sorted((ranks[word[i : i + 2]], i) for i in range(len(word) - 1))
    return [g for g in grams if g[0] <= grams[PREFIX - 1][0]]


def index_rows(word: str, ranks: dict[str, int]) -> Iterator[tuple[str, str, int, bool]]:
    """Keys under which a word is found (false) and looks for others (true)."""
    prefix = gram_prefix(word, ranks)
    for _, place in prefix:
        yield "<" + word[: place + 2], word, prefix[-1][0], False
        yield ">" + word[place:], word, prefix[-1][0], False
    # A letter changed behind the first pivot leaves what is before; otherwise the second is whole, and what follows it.
    first, second = pivots(prefix)
    yield "<" + word[: first + 2], word, prefix[-1][0], True
    yield ">" + word[second:], word, prefix[-1][0], True


def letters_of(word: Column) -> Column:
    """The letters of a word as bits, to rule out most pairs quickly: one
    changed letter alters two bits at most."""
    codes = F.transform(F.split(word, ""), lambda c: F.when(c != "", F.call_function("shiftleft", F.lit(1).cast("bigint"), F.ascii(c) % 64)).otherwise(F.lit(0).cast("bigint")))
    return F.aggregate(codes, F.lit(0).cast("bigint"), lambda bits, x: bits.bitwiseOR(x))


def near_words(words: DataFrame) -> DataFrame:
    """All pairs of ``words`` (word: distinct, of five letters or more) that
    differ by one inserted, deleted or replaced letter, both ways round: word, near.

    The bigrams are counted first; there are no more of them than pairs of
    letters, so they fit any task. Keys with many words are split into slots, and
    pairs are verified where they meet, so that only near ones are written.
    """
    grams = words.select(F.explode(F.transform(
        F.sequence(F.lit(1), F.char_length("word") - 1), lambda i: F.substring(F.col("word"), i, F.lit(2)))).alias("gram"))
    rarest_first = grams.groupBy("gram").count().orderBy("count", "gram").collect()
    ranks = {r["gram"]: at for at, r in enumerate(rarest_first)}

    def index(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame([row for word in batch["word"] for row in index_rows(word, ranks)], columns=["key", "word", "last", "looks"])

    rows = written(words.select("word").mapInPandas(index, "key string, word string, last int, looks boolean")
                   .withColumn("letters", letters_of(F.col("word"))), "gram-index")
    held, looking = rows.where(~F.col("looks")).drop("looks"), rows.where("looks").drop("looks")
    # At most MOST_SPLIT_KEYS keys can be as large as this.
    large = max(SLOT_WORDS, held.count() // MOST_SPLIT_KEYS)
    split = F.broadcast(held.groupBy("key").agg(F.ceil(F.count(F.lit(1)) / large).cast("int").alias("slots")).where(F.col("slots") > 1))
    slots = F.coalesce("slots", F.lit(1))
    held = held.join(split, "key", "left").withColumn("slot", F.pmod(F.xxhash64("word"), slots).cast("int")).drop("slots")
    looking = looking.join(split, "key", "left").withColumn("slot", F.explode(F.sequence(F.lit(0), slots - 1))).drop("slots")
    a, b = looking.alias("a"), held.hint("merge").alias("b")
    near = a.join(b, (F.col("a.key") == F.col("b.key")) & (F.col("a.slot") == F.col("b.slot"))
                  & (F.col("a.last") <= F.col("b.last")) & (F.bit_count(F.col("a.letters").bitwiseXOR(F.col("b.letters"))) <= 2)
                  & (F.levenshtein("a.word", "b.word", 1) == 1))
    both = F.explode(F.array(F.struct(F.col("a.word").alias("word"), F.col("b.word").alias("near")),
                             F.struct(F.col("b.word").alias("word"), F.col("a.word").alias("near"))))
    return near.select(both.alias("_x")).select("_x.*").distinct()


def last_forms(forms: DataFrame) -> DataFrame:
    """Follow each ``word`` of ``forms`` through its ``form`` to the last: word, root.

    A form is more frequent than its word, so no chain is a ring. Every round
    halves the chains.
    """
    found = written(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        on = found.select(F.col("word").alias("root"), F.col("root").alias("_next"))
        further = written(found.join(on, "root", "left").select("word", F.coalesce("_next", "root").alias("root"), F.col("_next").isNotNull().alias("_moved")), "roots")
        found = further.drop("_moved")
        if further.where("_moved").isEmpty():
            return found


def spelling_variants(words: DataFrame, least_n: int = 5, times: int = 5) -> DataFrame:
    """Group the spellings of ``words`` (word, n).

    Takes words that occur ``least_n`` times or more. Returns one row for each: word, form
    (its near word with the largest n, the first in code-point order among equals,
    if that is at least ``times`` its own n; else NULL), root (the last of the
    forms of its forms, or itself), n, n_near (near words) and form_n. An empty
    table gives an empty one.
    """
    words = written(words.where(F.col("n") >= least_n), "words")
    other = words.select(F.col("word").alias("near"), F.col("n").alias("near_n"))
    near = near_words(words).join(other, "near").groupBy("word").agg(
        F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), F.col("near").alias("form"))).alias("_most"))
    is_form = -F.col("_most.less") >= times * F.col("n")
    found = written(words.join(near, "word", "left").select(
        "word", F.when(is_form, F.col("_most.form")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"),
        F.when(is_form, -F.col("_most.less")).alias("form_n")), "forms")
    return found.join(last_forms(found.where(F.col("form").isNotNull())), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
