"""Near-duplicate embeddings by quantised products with rigorous error bounds.

Vectors are scaled to length 1 and rounded to whole numbers from -127 to 127
times a scale of their own. The product of two rounded vectors differs from
their cosine by at most the sum of their rounding errors, which are known
exactly. Only pairs whose product reaches the threshold less that bound are
computed again in double precision, so no pair is missed and none is wrong.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightops.llm.tiles import least_linked, pairs_of_tile, tiled
from flightops.operators.network import connected_components
from flightops.sources import written

SLOT_ROWS = 1024


def quantise(unit: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rounded rows, their scales, and the length of what rounding took off."""
    scale = np.abs(unit).max(1) / 127
    rounded = np.rint(unit / scale[:, None]).astype("i1")
    return rounded, scale, np.linalg.norm(unit - rounded * scale[:, None], axis=1)


def similar_pairs(x: np.ndarray, y: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of rows of ``x`` and ``y`` with a cosine of ``least`` or more."""
    # Divided by their largest number first, so that no square leaves the range of doubles.
    even = [v / np.abs(v).max(1, keepdims=True) for v in (x.astype("f8"), y.astype("f8"))]
    unit_x, unit_y = (v / np.linalg.norm(v, axis=1, keepdims=True) for v in even)
    (qx, sx, ex), (qy, sy, ey) = quantise(unit_x), quantise(unit_y)
    # Sums of products of whole numbers are exact in single precision up to 2**24.
    exact = "f4" if x.shape[1] * 127**2 < 1 << 24 else "f8"
    products = (qx.astype(exact) @ qy.astype(exact).T).astype("f8") * sx[:, None] * sy
    bound = ex[:, None] * (1 + ey) + ey + 1e-9
    a, b = np.nonzero(products >= least - bound)
    keep = []
    for at in range(0, len(a), 100_000):
        i, j = a[at : at + 100_000], b[at : at + 100_000]
        keep.append(np.einsum("ij,ij->i", unit_x[i], unit_y[j]) >= least)
    keep = np.concatenate(keep) if keep else np.zeros(0, bool)
    return a[keep], b[keep]


def link_embeddings(vectors: DataFrame, least: float = 0.93) -> DataFrame:
    """Link vectors of one label with a cosine of ``least`` or more.

    ``vectors`` has vec_id, embedding (array of numbers) and label. Returns one
    row per row: vec_id, n_links (other rows linked directly), component_id
    (least vec_id reachable by links, its own included) and kept (it is its
    component's least). Other columns are ignored.

    Rows with a NULL label or vec_id, and vectors that are NULL, empty, zero or hold
    a NULL or non-finite number, link with nothing; so do vectors of different
    lengths. Equal vectors of a label are compared once and count as often as
    they occur.
    """
    # Single-precision vectors travel as they are, at half the size, and become doubles where they are compared.
    kind = "array<float>" if vectors.schema["embedding"].dataType.simpleString() == "array<float>" else "array<double>"
    numbers = vectors.select("vec_id", "label", F.col("embedding").cast(kind).alias("embedding"))
    sound = F.coalesce(
        F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        & F.exists("embedding", lambda x: x != 0) & F.col("label").isNotNull() & F.col("vec_id").isNotNull(), F.lit(False))
    usable = numbers.where(sound).withColumn("_size", F.size("embedding"))
    distinct = written(
        usable.groupBy("label", "_size", "embedding").agg(F.min("vec_id").cast("bigint").alias("id"), F.count(F.lit(1)).alias("copies")),
        "distinct-vectors")
    slots = distinct.groupBy("label", "_size").agg(F.ceil(F.count(F.lit(1)) / SLOT_ROWS).alias("_n"))
    rows = tiled(distinct.join(slots, ["label", "_size"]), "label", "id", F.col("_n")).drop("_n")

    def compare(tile: pd.DataFrame) -> pd.DataFrame:
        x, ids, copies = np.stack(tile["embedding"].tolist()), tile["id"].to_numpy(), tile["copies"].to_numpy()
        one, two, alone = pairs_of_tile(tile["_slot"].to_numpy())
        a, b = similar_pairs(x[one], x[two], least)
        a, b = one[a], two[b]
        if alone:
            a, b = a[a < b], b[a < b]
        links = np.bincount(a, copies[b], len(ids)) + np.bincount(b, copies[a], len(ids))
        return pd.DataFrame({"id": ids, "links": links.astype("i8"), "other": ids[least_linked(len(ids), a, b)]})

    found = written(
        rows.groupBy("label", "_size", "_tile_a", "_tile_b").applyInPandas(compare, "id bigint, links bigint, other bigint")
        .where(F.col("links") > 0), "vector-links")
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    linked = distinct.join(links, "id", "left").join(connected_components(found, "id", "other"), "id", "left")
    linked = written(linked.select(
        "label", "embedding", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "id").alias("component_id")), "linked-vectors")
    return numbers.withColumn("_key", F.when(sound, F.col("label"))).join(
        linked.withColumnRenamed("label", "_key"), ["_key", "embedding"], "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"),
        F.coalesce("component_id", "vec_id").cast("bigint").alias("component_id"),
    ).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
