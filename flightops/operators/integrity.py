"""Key generation and key checks: dense ids, required and length checks,
unique keys and foreign keys.

These replace the write-time constraints of a row store with table-wide
validation: every input row is kept and carries the first reason it fails,
so a load job can store the good rows and report the bad ones.
"""

from __future__ import annotations

import weakref
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flightops.functions import all_true
from flightops.sources.tables import written

# Largest side broadcast without a second look.
BROADCAST_MAX_ROWS = 2_000_000


# Sources already checked, by DataFrame object: a DataFrame reads the files it
# listed when it was made, so its row count cannot change under it.
_checked_sources: weakref.WeakKeyDictionary = weakref.WeakKeyDictionary()


def _has_at_most(df: DataFrame, max_rows: int) -> bool:
    return df.count() <= max_rows


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS, source: DataFrame | None = None,
                       rows_per_source_row: int = 1) -> DataFrame:
    """Mark ``df`` for a broadcast join if it has at most ``max_rows`` rows.

    The check counts the rows, which for a plain Parquet table takes only the
    files' footers. A larger side is returned unmarked and joins by shuffle,
    so the broadcast never grows with the data.

    ``source`` names the table ``df`` is derived from when ``df`` holds at
    most ``rows_per_source_row`` rows per source row (a seat map and the
    pairs ranked from it, say). The check then reads the source instead, once
    per source DataFrame however many tables are derived from it.
    """
    if source is None:
        small = _has_at_most(df, max_rows)
    else:
        limit = max_rows // rows_per_source_row
        known = _checked_sources.get(source)
        if known is None or known[0] != limit:
            known = (limit, _has_at_most(source, limit))
            _checked_sources[source] = known
        small = known[1]
    return F.broadcast(df) if small else df


def growing(df: DataFrame) -> DataFrame:
    """Mark ``df`` as the side of a join that grows with the data.

    Spark decides by the size of the files whether to send a side to every
    machine by way of the driver. Ids take so little room in files that millions of
    rows pass as small, and then fill the driver's memory.
    """
    return df.hint("merge")


def in_even_parts(rows: DataFrame, source: DataFrame, *keys: str, rows_per_part: int = 250_000) -> DataFrame:
    """Bring rows with equal ``keys`` together, in parts of about ``rows_per_part`` rows.

    Spark sizes the parts of a shuffle by their packed bytes, so that one task can
    get millions of short rows, and more of them as the table grows. Here the number of
    parts grows instead. ``source`` is the table that ``rows`` come from; counting a
    Parquet table takes only the files' footers.
    """
    parts = max(rows.sparkSession.sparkContext.defaultParallelism, -(-source.count() // rows_per_part))
    return rows.repartition(parts, *keys)


def next_id(existing: DataFrame, id_col: str) -> int:
    """The stored maximum of ``id_col`` plus one, or 1 for an empty table."""
    top = existing.agg(F.max(id_col)).first()[0]
    return 1 if top is None else int(top) + 1


def total_before(rows: DataFrame, out: str, order_by: list[str], value: Column | None = None) -> DataFrame:
    """Add ``out``: the sum of ``value`` over all rows that come earlier in
    ``order_by`` order (the number of those rows without ``value``).

    A window over the whole table would put every row into one task. Instead
    the rows are cut into ranges of the order keys that hold about as many
    rows each, however the keys are spread; every range is summed by its own
    window, and a running sum over the ranges (one row each, so safe to
    broadcast) gives the sum before it. The ranges are written out once,
    because they come from a sample and must not change between the two
    steps; the sums themselves depend only on the order keys. NULL keys come
    first; rows that agree in all keys come in any order.
    """
    value = F.lit(1) if value is None else value
    ranges = written(
        rows.withColumn("_value", F.coalesce(value.cast("bigint"), F.lit(0)))
        .repartitionByRange(*order_by).withColumn("_range", F.spark_partition_id()), "ranges")
    sums = ranges.groupBy("_range").agg(F.sum("_value").alias("_sum"))
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sums.select("_range", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_offset"))
    within = Window.partitionBy("_range").orderBy(*order_by).rowsBetween(Window.unboundedPreceding, -1)
    return ranges.join(F.broadcast(offsets), "_range").withColumn(
        out, F.col("_offset") + F.coalesce(F.sum("_value").over(within), F.lit(0))
    ).drop("_value", "_range", "_offset")


def assign_ids(rows: DataFrame, id_col: str, order_by: list[str], start: int, step: int = 1) -> DataFrame:
    """Number rows ``start, start + step, ...`` in ``order_by`` order.

    The ids are dense and depend only on the order keys, never on how the
    input is split.
    """
    return total_before(rows, id_col, order_by).withColumn(id_col, (F.lit(start) + F.col(id_col) * step).cast("bigint"))


def check_columns(required: Iterable[str], max_lengths: dict[str, int]) -> Column:
    """The reason a row fails its column checks: ``null_value`` for a missing
    required value, else ``too_long`` for a text over its limit in characters,
    else NULL."""
    missing = F.lit(False)
    for c in required:
        missing = missing | F.col(c).isNull()
    too_long = F.lit(False)
    for c, n in max_lengths.items():
        too_long = too_long | F.coalesce(F.char_length(c) > n, F.lit(False))
    return F.when(missing, "null_value").when(too_long, "too_long")


def check_unique(rows: DataFrame, keys: list[str], order_col: str, first: str,
                 existing: DataFrame | None = None) -> DataFrame:
    """Add boolean ``duplicate_key``: the complete key is already stored in
    ``existing`` or occurs at a lower ``order_col`` among ``rows``; and
    ``first``, the lowest ``order_col`` among rows with the same key.

    A key with a NULL part repeats nothing. Grouping combines on the map side
    before the shuffle, so a key held by a large share of rows is counted
    without gathering its rows in one task; the join back is left to adaptive
    skew handling.
    """
    complete = all_true(*[F.col(k).isNotNull() for k in keys])
    firsts = rows.where(complete).groupBy(*keys).agg(F.min(order_col).alias(first))
    checked = rows.join(firsts, keys, "left")
    repeats = F.coalesce(F.col(first) < F.col(order_col), F.lit(False))
    if existing is None:
        return checked.withColumn("duplicate_key", repeats)
    checked = check_foreign_key(checked, existing, keys, "_stored")
    return checked.withColumn("duplicate_key", repeats | F.col("_stored")).drop("_stored")


def check_foreign_key(child: DataFrame, parent: DataFrame, keys: list[str] | dict[str, str], out: str) -> DataFrame:
    """Add boolean ``out``: the child's key is found among the parent's keys.

    ``keys`` maps child columns to parent columns (a list when the names
    agree). A NULL key part finds nothing.
    """
    mapping = dict(zip(keys, keys)) if isinstance(keys, list) else dict(keys)
    parent_keys = parent.select(*[F.col(p).alias(c) for c, p in mapping.items()]).distinct()
    found = child.join(parent_keys.withColumn("_found", F.lit(True)), list(mapping), "left")
    return found.withColumn(out, F.col("_found").isNotNull()).drop("_found")
