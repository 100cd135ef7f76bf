"""Quality rules for web text: repetition inside a text, and lines that many
documents of a host share.

All of it is built from Spark expressions. Counts inside a text use array
functions on its own row, so nothing but line hashes is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightops.llm.words import BLANKS, words_of
from flightops.sources import written

WINDOW = 5


def with_value(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def repeated_window_words(words: Column, n: int = WINDOW) -> Column:
    """Words that lie in a run of ``n`` words found twice or more in ``words``.

    Each window becomes one number: its hash, and its position in the low bits.
    Sorted, equal windows are neighbours; their words are then compared, so two
    windows with one hash do not count as equal.
    """

    def count(ws: Column, bits: Column, windows: Column) -> Column:
        mask = F.call_function("shiftleft", F.lit(1).cast("bigint"), bits) - 1
        place = lambda x: x.bitwiseAND(mask).cast("int")
        hash_of = lambda x: F.call_function("shiftrightunsigned", x, bits)

        def same(x: Column, y: Column) -> Column:
            return (hash_of(x) == hash_of(y)) & (F.slice(ws, place(x) + 1, n) == F.slice(ws, place(y) + 1, n))

        last = F.size(windows) - 1
        repeated = F.filter(windows, lambda x, i: ((i > 0) & same(x, F.get(windows, i - 1))) | ((i < last) & same(x, F.get(windows, i + 1))))
        starts = F.sort_array(F.transform(repeated, place))
        # A window adds the words that the one before it does not cover.
        return with_value(starts, lambda at: F.aggregate(
            F.transform(at, lambda p, i: F.when(i == 0, n).otherwise(F.least(F.lit(n), p - F.get(at, i - 1)))),
            F.lit(0).cast("bigint"), lambda total, x: total + x))

    def hashed(ws: Column, bits: Column) -> Column:
        # The first words of the windows; the others are found from them by position.
        return F.sort_array(F.transform(F.slice(ws, 1, F.size(ws) - (n - 1)), lambda w, i: F.call_function(
            "shiftleft", F.xxhash64(w, *(F.get(ws, i + k) for k in range(1, n))), bits).bitwiseOR(i.cast("bigint"))))

    counted = with_value(words, lambda ws: with_value(F.length(F.bin(F.size(ws))), lambda bits: with_value(
        hashed(ws, bits), lambda windows: count(ws, bits, windows))))
    return F.when(F.size(words) > n, counted).otherwise(F.lit(0).cast("bigint"))


def with_text_counts(documents: DataFrame) -> DataFrame:
    """Add what the rules need to know of each whole ``text``, NULL as empty:
    n_words, word_chars, n_symbols (``#*$%&|<>``), n_dup_lines (lines with a
    word that equal an earlier line) and n_repeat_words."""
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(BLANKS)) != "")
    counts = with_value(words_of(F.col("text")), lambda ws: F.struct(
        F.size(ws).cast("bigint").alias("n_words"),
        F.char_length(F.array_join(ws, "")).cast("bigint").alias("word_chars"),
        repeated_window_words(ws).alias("n_repeat_words")))
    duplicates = with_value(lines, lambda ls: (F.size(ls) - F.size(F.array_distinct(ls))).cast("bigint"))
    symbols = (F.char_length(text) - F.char_length(F.regexp_replace(text, "[#*$%&|<>]+", ""))).cast("bigint")
    return documents.withColumn("_counts", counts).withColumns({
        "n_words": F.col("_counts.n_words"), "word_chars": F.col("_counts.word_chars"), "n_symbols": symbols,
        "n_dup_lines": duplicates, "n_repeat_words": F.col("_counts.n_repeat_words")}).drop("_counts")


def line_key(line: Column) -> Column:
    """Hash of a line without case, digits and the blanks around it."""
    return F.xxhash64(F.btrim(F.regexp_replace(F.lower(line), "[0-9]+", "0"), F.lit(BLANKS)))


def common_lines(documents: DataFrame, most_share: float, most_documents: int) -> DataFrame:
    """The lines to remove, per host and text: ``_host``, ``_text`` (hash of
    the text), ``_lines`` (their keys) and ``_common`` (their characters).

    A line goes when more than ``most_share`` of the host's documents hold it,
    and more than ``most_documents`` of them. Exact copies count as one
    document, for they say nothing about the line.
    One document keeps it, the one with the least hash, so that no line is lost
    to the corpus. Counts combine before the shuffle. They are written out, so
    that the join that finds the documents of a common line can be split.
    """
    lines = F.filter(F.split("text", "\n"), lambda x: F.btrim(x, F.lit(BLANKS)) != "")
    held = documents.where(F.col("text").isNotNull()).select(
        F.coalesce("source", F.lit("")).alias("_host"), F.xxhash64("text").alias("_text"), F.explode(
            F.transform(lines, lambda x: F.struct(line_key(x).alias("_line"), F.char_length(x).alias("_n")))).alias("_x"))
    held = held.select("_host", "_text", "_x.*").groupBy("_host", "_text", "_line").agg(F.max("_n").alias("_n"))
    texts = held.groupBy("_host", "_line").agg(F.count(F.lit(1)).alias("_texts"), F.min("_text").alias("_keeper"))
    frequent = written(texts.where(F.col("_texts") > most_documents), "frequent-lines")
    sizes = documents.where(F.col("text").isNotNull()).select(F.coalesce("source", F.lit("")).alias("_host"), F.xxhash64("text").alias("_text"))
    sizes = written(sizes.distinct().groupBy("_host").agg(F.count(F.lit(1)).alias("_of")), "host-sizes")
    common = written(frequent.join(sizes, "_host").where(F.col("_texts") > most_share * F.col("_of")).drop("_texts", "_of"), "common-lines")
    gone = held.join(common, ["_host", "_line"]).where(F.col("_text") != F.col("_keeper"))
    return written(gone.groupBy("_host", "_text").agg(F.collect_set("_line").alias("_lines"), F.sum("_n").alias("_common")), "lines-to-go")


def apply_quality_rules(documents: DataFrame, most_documents: int = 10, least_left: float = 0.5, most_share: float = 0.05) -> DataFrame:
    """Judge every row of ``documents`` (doc_id, text, source as its host).

    A text fails the base rules with fewer than 10 words, or with more than a
    fifth of them in repeated runs of five. Then lines are removed that more
    than ``most_share`` of the host's documents hold, so that the verdict does
    not depend on the host's size; up to ``most_documents`` documents say too
    little. A document is depleted that keeps less than ``least_left`` of its
    characters (a line repeated inside the text counts once among those removed).

    All columns stay; the counts of ``with_text_counts``, base_failed, kept and
    clean_text (the text without common lines) are added, in place of any with
    these names. A NULL text has no words and fails; NULL and empty sources are
    one host; repeated rows are judged each and alike.
    """
    judged = with_text_counts(documents).withColumns({
        "base_failed": (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words")),
        "_host": F.coalesce("source", F.lit("")), "_text": F.xxhash64("text"), "_chars": F.char_length("text")})
    depleted = F.coalesce(F.col("_common") > (1 - least_left) * F.col("_chars"), F.lit(False))
    left = F.array_join(F.filter(F.split("text", "\n"), lambda x: ~F.array_contains("_lines", line_key(x))), "\n")
    return judged.join(common_lines(documents, most_share, most_documents), ["_host", "_text"], "left").withColumns({
        "kept": ~F.col("base_failed") & ~depleted,
        "clean_text": F.when(F.col("_lines").isNull(), F.col("text")).otherwise(left),
    }).drop("_host", "_text", "_chars", "_lines", "_common")
