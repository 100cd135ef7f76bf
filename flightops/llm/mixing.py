"""Mixing sources to target weights by pivotal dependent rounding.

Each source gets a share of all words by its weight. A document of the source
then has the same expected number of copies, mostly a fraction. Pivotal
rounding takes two documents with fractional parts and moves mass from one to
the other, at random but true to both expectations, until one part is 0 or 1.
What one document gives in words the other takes, so a source's words stay at
its target up to a single last document.

Groups of documents are rounded in parallel. Each leaves at most one document
with a fractional part, and these residuals are grouped and rounded again, up
a tree, until every source has at most one left.
"""

from __future__ import annotations

import math
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightops.operators.integrity import total_before
from flightops.sources import written

# Documents that one task rounds together, on average.
GROUP_ROWS = 1024


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = (5, 2, 1), most: int = 3) -> DataFrame:
    """Words each source gives to the mix, from rows of (source, size).

    Sources in code point order, NULL last, weigh ``weights``, repeating, and
    share the sum of all sizes. No target exceeds ``most`` times the source's
    size; the excess is shared by weight among the others until none is above.
    Returns source, source_size, target and documents (their number).
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("documents"))
    ranked = total_before(totals.withColumn("_last", F.col("source").isNull()), "_rank", ["_last", "source"])
    ranked = ranked.withColumn("_weight", F.element_at(F.array(*map(F.lit, weights)), (F.col("_rank") % len(weights) + 1).cast("int")))
    ranked = written(ranked.select("source", "source_size", "documents", "_weight"), "sources")
    total, weight = ranked.agg(F.sum("source_size"), F.sum("_weight")).first()
    if not total:
        return ranked.select("source", "source_size", F.lit(0.0).alias("target"), "documents")
    share, full = total / weight, -1
    while True:
        # A larger share fills more sources, never fewer, so this ends when the number stays.
        above = F.col("source_size") * most <= F.col("_weight") * share
        filled, words, weight = ranked.agg(
            F.count_if(above), F.sum(F.when(above, F.col("source_size") * most).otherwise(0)),
            F.sum(F.when(above, 0).otherwise(F.col("_weight")))).first()
        if filled == full:
            break
        full, share = filled, (total - words) / weight
    target = F.least(F.col("source_size") * F.lit(float(most)), F.col("_weight") * F.lit(share))
    return ranked.select("source", "source_size", target.alias("target"), "documents")


def _snapped(part: float) -> float:
    """0 or 1 for a part that differs from it by the error of a sum only."""
    return float(round(part)) if abs(part - round(part)) < 1e-12 else part


def pivot(parts: list[float], sizes: list[int], chances: list[float]) -> list[float]:
    """Round the fractional ``parts`` of documents with ``sizes`` above 0.

    At most one part stays a fraction; the sum of part times size stays as it
    is, and each part keeps its value as its expectation over ``chances``,
    even numbers from 0 to 1.
    """
    parts, held = list(parts), -1
    for k, q in enumerate(parts):
        if not 0 < q < 1:
            continue
        if held < 0:
            held = k
            continue
        p, ratio = parts[held], sizes[k] / sizes[held]
        up, down = min(1 - p, q * ratio), min(p, (1 - q) * ratio)
        if chances[k] * (up + down) < down:
            p, q = (1.0, q - up / ratio) if up == 1 - p else (p + up, 0.0)
        else:
            p, q = (0.0, q + down / ratio) if down == p else (p - down, 1.0)
        parts[held], parts[k] = _snapped(p), _snapped(q)
        held = held if 0 < parts[held] < 1 else k if 0 < parts[k] < 1 else -1
    return parts


def _round_group(rows: pa.Table) -> pa.Table:
    # Of two documents the smaller is mostly settled first; from large to small, the one left over comes out small.
    rows = rows.sort_by([("_size", "descending"), ("_key", "ascending")])
    parts = pivot(*(rows[c].to_pylist() for c in ("_part", "_size", "_chance")))
    return rows.set_column(rows.schema.get_field_index("_part"), "_part", pa.array(parts, pa.float64()))


def mix_sources(documents: DataFrame, size: Column, weights: tuple[int, ...] = (5, 2, 1), most: int = 3) -> DataFrame:
    """Add to every row of ``documents`` the copies that the mix takes of it.

    ``size`` gives a row's words. Adds the columns size, source_size, target
    and copies (0 to ``most``), in place of any that have these names; all
    others are kept. The choice depends only on doc_id, source and size, so
    reruns agree.

    A NULL source is a source of its own. Rows of size 0, which NULL counts
    as, weigh nothing and stay once. Repeated rows are rounded each.
    """
    added = ("size", "source_size", "target", "copies")
    kept = [c for c in documents.columns if c not in added]
    rows = documents.select(
        F.struct(*kept).alias("_row"), F.col("source").alias("_source"), F.xxhash64("doc_id").alias("_key"),
        F.coalesce(size, F.lit(0)).cast("bigint").alias("_size"))
    targets = source_targets(rows.select(F.col("_source").alias("source"), F.col("_size").alias("size")), weights, most)
    copies = F.when(F.col("_size") == 0, 1.0).otherwise(F.col("target") / F.nullif("source_size", F.lit(0)))
    rows = rows.join(targets, F.col("_source").eqNullSafe(F.col("source"))).drop("source").withColumn("_copies", copies)
    rows = rows.withColumn("_whole", F.floor("_copies")).withColumn("_part", F.col("_copies") - F.col("_whole")).drop("_copies")
    open_, (largest,) = F.col("_part") % 1 != 0, targets.agg(F.max("documents")).first()
    rounded, level = [], 0
    while True:
        groups = F.ceil(F.col("documents") / GROUP_ROWS)
        rows = rows.withColumns({"_group": F.pmod(F.xxhash64("_key", F.lit(level)), groups), "documents": groups})
        rows = rows.withColumn("_chance", F.shiftrightunsigned(F.xxhash64("_key", F.lit(-1 - level)), 11) * F.lit(2.0**-53))
        rows = written(rows.groupBy("_source", "_group").applyInArrow(_round_group, rows.schema), "rounded")
        largest, level = math.ceil((largest or 0) / GROUP_ROWS), level + 1
        if largest <= 1:
            break
        rounded.append(rows.where(~open_))
        rows = rows.where(open_)
    # One document of a source is left at most, and no other can take what it gives.
    last = F.when(open_, (F.col("_chance") < F.col("_part")).cast("double")).otherwise(F.col("_part"))
    rounded.append(rows.withColumn("_part", last))
    return reduce(DataFrame.unionAll, rounded).select(
        "_row.*", F.col("_size").alias("size"), "source_size", "target", (F.col("_whole") + F.col("_part")).cast("int").alias("copies"))
