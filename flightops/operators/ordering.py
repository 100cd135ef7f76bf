"""Looking ahead and back along an order, however many rows share a key.

A window per key would gather a frequent key's rows in one task. Here the rows
are cut into ranges by key and order, each range is searched by its own window,
and a small table with one row for each key in each range carries the result on
to the others. This gives as-of joins: put both tables in one order, and every
row of the first finds the nearest row of the second.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from flightops.sources.tables import written


def _carried(rows: DataFrame, out: str, keys: list[str], order_by: list[str], value: Column, after: bool) -> DataFrame:
    pick, either = (F.min, F.least) if after else (F.max, F.greatest)

    def passed(keys: list[str], order_by: list[str]) -> WindowSpec:
        # A frame that grows takes one step a row, one that shrinks is aggregated anew
        # for every row. So to look ahead, the order is turned round.
        order = [F.col(c).desc() if after else F.col(c).asc() for c in order_by]
        return Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)

    # Written out, because the ranges come from a sample and must not change between the two steps.
    ranges = written(rows.withColumn("_value", value).repartitionByRange(*keys, *order_by)
                     .withColumn("_range", F.spark_partition_id()), "ranges")
    inside = pick("_value").over(passed(["_range", *keys], order_by))
    beyond = ranges.groupBy("_range", *keys).agg(pick("_value").alias("_value")).select(
        "_range", *keys, pick("_value").over(passed(keys, ["_range"])).alias("_beyond"))
    beyond = beyond.where(F.col("_beyond").isNotNull())
    return ranges.withColumn("_inside", inside).join(beyond, ["_range", *keys], "left").withColumn(
        out, either("_inside", "_beyond")).drop("_value", "_range", "_inside", "_beyond")


def least_after(rows: DataFrame, out: str, keys: list[str], order_by: list[str], value: Column) -> DataFrame:
    """Add ``out``: the least ``value`` among the rows with the same ``keys``
    that come later in ``order_by`` order; NULL if there is none. NULL keys find nothing beyond
    their range, so leave them out."""
    return _carried(rows, out, keys, order_by, value, after=True)


def greatest_before(rows: DataFrame, out: str, keys: list[str], order_by: list[str], value: Column) -> DataFrame:
    """Add ``out``: the greatest ``value`` among the earlier rows, likewise."""
    return _carried(rows, out, keys, order_by, value, after=False)
