"""Removal of blocks of lines that repeat across a corpus.

A block is two neighbouring lines or more with enough characters together. It
repeats exactly if the short blocks in it do: the fewest lines that make a block
from each line on, and those that make one up to each line. These depend on
their own lines alone, so they are alike wherever the block stands, and together
they cover all of it. Everything is built from Spark expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightops.llm.quality_rules import with_value
from flightops.sources import written

# A block is one number: its first line times this, plus its lines.
FIRST = 1 << 31


def blocks_of(lines: Column, least_chars: int) -> Column:
    """The shortest blocks from each line of an array on, and up to each line."""
    # Characters with line ends times FIRST, plus lines: one number adds up both.
    sizes = F.transform(lines, lambda x: (F.char_length(x) + 1).cast("bigint") * FIRST + 1)
    enough = F.lit((least_chars + 1) * FIRST)

    def reached(sizes: Column) -> Column:
        def add(x: Column, i: Column) -> Column:
            two = x + F.get(sizes, i + 1)
            more = F.aggregate(F.slice(sizes, i + 3, max(1, least_chars)), two, lambda sum_, y: F.when(sum_ < enough, sum_ + y).otherwise(sum_))
            return F.when(two < enough, more).otherwise(two)

        return F.transform(F.slice(sizes, 1, F.size(sizes) - 1), add)

    def blocks(sizes: Column) -> Column:
        onward = F.transform(reached(sizes), lambda s, i: F.when(s >= enough, i * F.lit(FIRST) + s % FIRST))
        back = with_value(F.reverse(sizes), lambda turned: F.transform(reached(turned), lambda s, i: F.when(
            s >= enough, (F.size(turned) - i - s % FIRST) * FIRST + s % FIRST)))
        return F.array_compact(F.array_distinct(F.concat(onward, back)))

    return with_value(sizes, blocks)


def first_line(block: Column) -> Column:
    return F.call_function("shiftright", block, F.lit(31)).cast("int")


def remove_repeated_lines(documents: DataFrame, least_chars: int = 50) -> DataFrame:
    """Take out of every ``text`` the blocks of lines that an earlier document,
    or an earlier place in it, holds as well.

    A block has two lines or more and at least ``least_chars`` characters, line
    ends between them included. The first one in order of doc_id and line stays;
    later ones go if they are equal byte for byte, which their SHA-256 digests
    tell, and do not overlap the first. So the first of equal lines always
    stays. All columns stay; n_lines and n_removed are added, in place of any
    with these names. A NULL text stays NULL, a NULL doc_id comes first, and rows
    repeated in doc_id and text are one document.

    Only digests are compared; texts are shuffled once, to cut them.
    """
    identity = {"_id": F.coalesce(F.col("doc_id").cast("bigint"), F.lit(-(1 << 63))), "_text": F.xxhash64("text"), "_lines": F.split("text", "\n")}
    rows = documents.withColumns(identity)
    digest = lambda lines, block: F.unhex(F.sha2(F.array_join(F.slice(lines, first_line(block) + 1, (block % FIRST).cast("int")), "\n"), 256))
    blocks = rows.where(F.size("_lines") > 1).select("_id", "_text", F.explode(with_value(F.col("_lines"), lambda ls: F.transform(
        blocks_of(ls, least_chars), lambda b: F.struct(b.alias("_block"), digest(ls, b).alias("_digest"))))).alias("_x")).select("_id", "_text", "_x.*")
    place = F.struct("_id", "_text", "_block")
    # Written out, so that the join can split a block that many documents share.
    repeated = written(
        blocks.groupBy("_digest").agg(F.min(place).alias("_first"), F.max(place).alias("_last"))
        .where(F.col("_first") != F.col("_last")).select("_digest", "_first"), "repeated-blocks")
    in_first = (F.col("_id") == F.col("_first._id")) & (F.col("_text") == F.col("_first._text")) & (
        first_line(F.col("_block")) < first_line(F.col("_first._block")) + F.col("_block") % FIRST)
    gone = written(blocks.join(repeated, "_digest").where(~in_first).groupBy("_id", "_text").agg(F.collect_set("_block").alias("_gone")), "blocks-to-go")

    cut_out = F.flatten(F.transform("_gone", lambda b: F.sequence(first_line(b), first_line(b) + (b % FIRST).cast("int") - 1)))
    left = with_value(F.col("_lines"), lambda ls: F.transform(
        F.array_except(F.sequence(F.lit(0), F.size(ls) - 1), cut_out), lambda i: F.get(ls, i)))
    # Merged at every size: these lists take far more memory than their files do.
    cut = rows.join(gone.hint("merge"), ["_id", "_text"], "left").withColumn("_left", F.when(F.col("_gone").isNull(), F.col("_lines")).otherwise(left))
    return cut.withColumns({
        "text": F.when(F.col("_gone").isNull(), F.col("text")).otherwise(F.array_join("_left", "\n")),
        "n_lines": F.coalesce(F.size("_lines"), F.lit(0)), "n_removed": F.coalesce(F.size("_lines") - F.size("_left"), F.lit(0)),
    }).drop("_id", "_text", "_lines", "_gone", "_left")
