"""Comparing all rows of a group in tiles, whatever the size of the group.

The rows of a group are dealt into slots of bounded size. One tile compares two
slots, or a slot with itself, so every pair of rows meets in exactly one tile.
A tile reports sums and a few links for its own rows, never its pairs.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def tiled(rows: DataFrame, group: str, id_col: str, slots: Column) -> DataFrame:
    """``rows`` once for each tile that needs them: adds _slot, _tile_a and
    _tile_b. ``slots`` is the number of slots of the row's group."""
    rows = rows.withColumn("_slots", slots.cast("int")).withColumn("_slot", F.pmod(F.xxhash64(group, id_col), "_slots").cast("int"))
    return rows.withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_slots") - 1))).withColumns(
        {"_tile_a": F.least("_slot", "_other"), "_tile_b": F.greatest("_slot", "_other")}).drop("_slots", "_other")


def pairs_of_tile(slot: np.ndarray) -> tuple[np.ndarray, np.ndarray, bool]:
    """Rows to compare with rows: two slots with each other, or one with itself."""
    low = slot == slot.min()
    alone = bool(low.all())
    return np.flatnonzero(low), np.flatnonzero(low if alone else ~low), alone


def least_linked(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of ``n`` rows the least row that links ``a`` to ``b`` join it to."""
    least = np.arange(n)
    while True:
        before = least.copy()
        np.minimum.at(least, a, before[b])
        np.minimum.at(least, b, before[a])
        least = least[least]
        if (least == before).all():
            return least
