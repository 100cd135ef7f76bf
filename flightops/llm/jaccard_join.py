"""Near-duplicate texts: Jaccard similarity of word shingles by a MinHash forest.

A text's shingles are its runs of five words. Each tree of the forest keeps a
text under a row of MinHash values, its path. Texts that share a long prefix of a
path are very similar. So long prefixes are matched first, and then shorter and
shorter ones, until two texts at the threshold share one in some tree with the
wanted recall. Texts that longer prefixes have joined need no further comparison
with each other, which keeps the short prefixes cheap.

Texts under one prefix are compared by their sketches, the first values of all
paths. What sketches leave together is then compared exactly, each text with all
others of its group, in tiles.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightops.llm.tiles import least_linked, pairs_of_tile, tiled
from flightops.operators.network import connected_components
from flightops.sources import written

TREES, DEPTH = 30, 12
# How far apart in a tree's order two candidates may lie to be compared.
NEIGHBOURS = 64
# Values of each path that the sketch takes.
SKETCHED = 6
# Texts and shingles that a slot of a tile holds, about.
SLOT_TEXTS, SLOT_SHINGLES = 2_000, 64_000
# Numbers in a table of texts and shingles.
CELLS = 8_000_000
# Sketches of texts at the threshold agree less than this far below it once in a million.
SKETCH_SLACK = 0.15
BLANK = np.isin(np.arange(256), [32, *range(9, 14)])
LETTER = np.random.default_rng(1).integers(1 << 63, size=256, dtype="u8")
BASE = 0x9E3779B97F4A7C15


def prefix_lengths(similarity: float, recall: float, trees: int = TREES, depth: int = DEPTH, step: int = 3) -> list[int]:
    """The prefixes to match, from whole paths on, shorter by ``step`` each: up
    to the first at which two texts of that similarity share a prefix in one of
    the trees with a chance of ``recall`` or more."""
    lengths = [depth]
    while lengths[-1] > 1 and 1 - (1 - similarity ** lengths[-1]) ** trees < recall:
        lengths.append(max(1, lengths[-1] - step))
    return lengths


def mixed(x: np.ndarray) -> np.ndarray:
    """64-bit numbers scattered one-to-one."""
    x = (x ^ x >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ x >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return x ^ x >> np.uint64(31)


@lru_cache(maxsize=1)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the base and of its inverse, modulo 2**64."""
    return tuple(np.cumprod(np.append(np.uint64(1), np.full(n - 1, b, "u8")), dtype="u8") for b in (BASE, pow(BASE, -1, 1 << 64)))


def word_hashes(text: str) -> np.ndarray:
    """A hash of each word, from running sums over the bytes of the text."""
    data = np.frombuffer(text.encode("utf-8", "surrogatepass"), "u1")
    edges = np.flatnonzero(np.diff(np.concatenate([[True], BLANK[data], [True]])))
    up, down = _powers(1 << max(16, len(data).bit_length()))
    sums = np.append(np.uint64(0), np.cumsum(LETTER[data] * up[: len(data)], dtype="u8"))
    starts, ends = edges[::2], edges[1::2]
    return mixed((sums[ends] - sums[starts]) * down[starts])


def shingles(text: str, n: int = 5) -> np.ndarray:
    """The distinct runs of ``n`` words as 64-bit hashes in rising order; a
    shorter text is one run, and a text without words has none."""
    words = word_hashes(text)
    rolled = np.zeros(max(1, len(words) - n + 1) if len(words) else 0, "u8")
    for k in range(min(n, len(words))):
        rolled = mixed(rolled + words[k : k + len(rolled)] + np.uint64(k + 1))
    return np.unique(rolled)


def minhashes(found: np.ndarray, n: int) -> np.ndarray:
    """``n`` MinHash values: the least of the shingles under as many hashes."""
    rng = np.random.default_rng(2)
    factors, offsets = rng.integers(1 << 32, size=n, dtype="u4") | np.uint32(1), rng.integers(1 << 32, size=n, dtype="u4")
    short, least = (found >> np.uint64(32)).astype("u4"), np.full(n, -1).astype("u4")
    for at in range(0, len(short), 1024):
        hashed = short[at : at + 1024, None] * factors + offsets
        np.minimum(least, (hashed ^ hashed >> np.uint32(15)).min(0), out=least)
    return least


def _signatures(lengths: list[int]):
    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 512):
                part, rows = batch.iloc[at : at + 512], []
                for doc_id, digest, text in zip(part["doc_id"], part["digest"], part["text"]):
                    found = shingles(text)
                    paths = minhashes(found, TREES * DEPTH).reshape(TREES, DEPTH)
                    prefix, keys = np.arange(TREES, dtype="u8"), {}
                    for length, column in enumerate(paths.T, 1):
                        prefix = mixed(prefix * np.uint64(BASE) + column)
                        keys[length] = prefix.view("i8")
                    print_ = (int(np.bitwise_xor.reduce(mixed(found))), int(found.sum(dtype="u8")))
                    sketch = paths[:, :SKETCHED].astype("u1").tobytes()
                    rows.append((doc_id, digest, len(found), *np.array(print_, "u8").view("i8").tolist(), sketch, *(keys[n] for n in lengths)))
                yield pd.DataFrame(rows, columns=["doc_id", "digest", "n", "_p", "_q", "sketch", *(f"keys_{n}" for n in lengths)])

    return sign


def _neighbours(least: float):
    def link(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = None
        for batch in batches:
            batch = batch if held is None else pd.concat([held, batch], ignore_index=True)
            key, ids = batch["key"].to_numpy(), batch["id"].to_numpy()
            sketch = np.frombuffer(b"".join(batch["sketch"]), "u1").reshape(len(batch), -1)
            distinct, code = np.unique(ids, return_inverse=True)
            least_of = np.arange(len(distinct))
            for apart in range(1, min(NEIGHBOURS, len(batch) - 1) + 1):
                a = np.flatnonzero(key[apart:] == key[:-apart])
                if not len(a):
                    break
                a = np.concatenate([x[(sketch[x] == sketch[x + apart]).mean(1) >= least] for x in np.array_split(a, len(a) // 10_000 + 1)])
                # Joined up at once: a text is linked with one other, not with each of its neighbours.
                least_of = least_linked(len(distinct), np.append(code[a], np.arange(len(distinct))), np.append(code[a + apart], least_of))
            linked = least_of != np.arange(len(distinct))
            yield pd.DataFrame({"a": distinct[linked], "b": distinct[least_of[linked]]})
            held = batch.iloc[-NEIGHBOURS:]

    return link


def common_counts(found: list[np.ndarray], one: np.ndarray, two: np.ndarray) -> np.ndarray:
    """How many shingles each text of ``one`` shares with each of ``two``."""
    _, column, times = np.unique(np.concatenate(found), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(len(found)), [len(x) for x in found])
    keep = times[column] > 1  # a shingle of one text alone is in no common part
    row, column = row[keep], (np.cumsum(times > 1) - 1)[column[keep]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    common = np.zeros((len(one), len(two)), "f4")
    shared = int((times > 1).sum())
    width = max(1, min(shared, CELLS // len(found)))
    for at in range(0, shared, width):
        first, last = np.searchsorted(column, [at, at + width])
        table = np.zeros((len(found), width), "f4")
        table[row[first:last], column[first:last] - at] = 1
        common += table[one] @ table[two].T
    return common


def compare_sketches(least: float):
    """Links the texts of a tile whose sketches agree in ``least`` of their
    values, each with one other, unless they are of one cluster."""

    def compare(tile: pd.DataFrame) -> pd.DataFrame:
        ids, cluster = tile["id"].to_numpy(), tile["cluster"].to_numpy()
        sketch = np.frombuffer(b"".join(tile["sketch"]), "u1").reshape(len(tile), -1)
        one, two, _ = pairs_of_tile(tile["_slot"].to_numpy())
        a, b = [], []
        for x in one:
            near = two[(cluster[two] != cluster[x]) & ((sketch[two] == sketch[x]).mean(1) >= least)]
            a.append(np.full(len(near), x))
            b.append(near)
        linked = least_linked(len(ids), np.concatenate(a), np.concatenate(b))
        return pd.DataFrame({"a": ids, "b": ids[linked]})[linked != np.arange(len(ids))]

    return compare


def with_clusters(held: DataFrame, clusters: DataFrame | None) -> DataFrame:
    """``held`` with the cluster of each id, itself as long as it is alone."""
    if clusters is None:
        return held.withColumn("cluster", F.col("id"))
    return held.join(clusters.withColumnRenamed("component", "cluster"), "id", "left").withColumn("cluster", F.coalesce("cluster", "id"))


def candidate_clusters(texts: DataFrame, lengths: list[int], least: float) -> DataFrame:
    """Clusters of ``texts`` (id, sketch, keys of each prefix length) linked by a
    shared prefix and sketches that agree in ``least`` of their values: id, component."""
    clusters = None
    for length in lengths:
        held = texts.select("id", F.explode(f"keys_{length}").alias("key"))
        shared = written(with_clusters(held, clusters).groupBy("key").agg(
            F.count(F.lit(1)).alias("n"), F.min("cluster").alias("_a"), F.max("cluster").alias("_b")).where("_a < _b").select("key", "n"), "shared-prefixes")
        candidates = written(held.join(shared, "key"), "candidates")
        # Few texts under a prefix stay in one task and are all compared; many are ordered by sketch first.
        many = F.col("n") > NEIGHBOURS + 1
        ordered = candidates.join(texts.select("id", "sketch"), "id").repartitionByRange(
            "key", F.when(many, F.col("sketch")), F.when(many, F.col("id"))).sortWithinPartitions("key", "sketch", "id")
        near = ordered.select("key", "sketch", "id").mapInPandas(_neighbours(least), "a bigint, b bigint").distinct()
        if clusters is not None:
            near = near.unionByName(clusters.select(F.col("id").alias("a"), F.col("component").alias("b")))
        clusters = written(connected_components(near, "a", "b"), "clusters")
    # Where many texts share a prefix, those not yet in one cluster are all compared.
    apart = written(with_clusters(candidates.where(many), clusters), "texts-apart")
    several = apart.groupBy("key").agg(F.ceil(F.count(F.lit(1)) / SLOT_TEXTS).alias("_n"), F.min("cluster").alias("_a"), F.max("cluster").alias("_b")).where("_a < _b")
    tiles = tiled(apart.join(several.select("key", "_n"), "key").join(texts.select("id", "sketch"), "id"), "key", "id", F.col("_n")).drop("_n", "n")
    more = written(tiles.groupBy("key", "_tile_a", "_tile_b").applyInPandas(compare_sketches(least), "a bigint, b bigint"), "more-links")
    if more.isEmpty():
        return clusters
    return written(connected_components(more.unionByName(clusters.select(F.col("id").alias("a"), F.col("component").alias("b"))), "a", "b"), "clusters")


def likely_among(rows: DataFrame, wanted: DataFrame, keys: list[str], slots: int = 1 << 17) -> DataFrame:
    """The ``rows`` whose ``keys`` are in ``wanted``, and by chance a few others.

    ``wanted`` becomes a table of ``slots`` rows of 64 bits at most, small enough
    to broadcast whatever its size, so that a join after this shuffles only what it needs.
    """
    place = F.xxhash64(*keys)
    slot, bit = F.pmod(place, F.lit(slots)).alias("_slot"), F.call_function("shiftright", place, F.lit(40)).bitwiseAND(F.lit(63)).cast("int")
    bits = wanted.select(slot, F.call_function("shiftleft", F.lit(1).cast("bigint"), bit).alias("_bit")).groupBy("_slot").agg(F.bit_or("_bit").alias("_bits"))
    return rows.withColumn("_slot", slot).join(F.broadcast(bits), "_slot").where(
        F.call_function("shiftright", F.col("_bits"), bit).bitwiseAND(F.lit(1)) == 1).drop("_slot", "_bits")


def jaccard_join(documents: DataFrame, similarity: float = 0.8, recall: float = 0.9998) -> DataFrame:
    """Link documents (doc_id, text) whose sets of five-word shingles have a
    Jaccard similarity of ``similarity`` or more.

    Returns one row per row: doc_id, n_links (other rows linked directly),
    class_id (least doc_id reachable by links, its own included) and kept (it
    is its class's least). Words are runs of other characters than blanks, tabs
    and line ends, compared as they are; texts under five words are one shingle.

    ``recall`` is the chance that two texts right at the threshold become
    candidates; it is higher for closer ones. Texts with equal shingles are one
    text to the join and count as often as they occur; different texts under one
    doc_id are different texts. NULL and empty texts and rows without doc_id link
    with nothing. Other columns are ignored.
    """
    lengths = prefix_lengths(similarity, recall)
    texts = documents.select(F.col("doc_id").cast("bigint"), F.coalesce("text", F.lit("")).alias("text")).withColumn("digest", F.xxhash64("text"))
    usable = F.col("doc_id").isNotNull() & F.col("text").rlike(r"[^\x20\x09-\x0D]")
    columns = "doc_id bigint, digest bigint, n int, _p bigint, _q bigint, sketch binary" + "".join(f", keys_{n} array<bigint>" for n in lengths)
    signed = written(texts.where(usable).mapInPandas(_signatures(lengths), columns), "signatures")
    # One row of each class of equal texts stands for it, under a number of its own.
    classes = written(signed.groupBy("_p", "_q", "n").agg(
        F.min(F.struct("doc_id", "digest")).alias("_first"), F.count(F.lit(1)).alias("copies")).select("_p", "_q", "n", "copies", "_first.*").withColumn(
        "id", F.monotonically_increasing_id()), "equal-texts")
    one_each = written(signed.join(classes.select("id", "_p", "_q", "n", "doc_id", "digest"), ["_p", "_q", "n", "doc_id", "digest"]).select(
        "id", "sketch", *(f"keys_{n}" for n in lengths)).dropDuplicates(["id"]), "different-texts")

    groups = written(candidate_clusters(one_each, lengths, similarity - SKETCH_SLACK).join(classes, "id"), "candidate-groups")
    slots = groups.groupBy("component").agg(F.ceil(F.sum("n") / SLOT_SHINGLES).alias("_slots_of"))
    needed = likely_among(texts, groups, ["doc_id", "digest"]).hint("merge")
    members = groups.join(slots, "component").join(needed, ["doc_id", "digest"]).dropDuplicates(["id"])
    rows = tiled(members, "component", "id", F.col("_slots_of")).select("component", "_tile_a", "_tile_b", "_slot", "id", "copies", "text")

    def compare(tile: pd.DataFrame) -> pd.DataFrame:
        found, ids, copies = [shingles(t) for t in tile["text"]], tile["id"].to_numpy(), tile["copies"].to_numpy()
        one, two, alone = pairs_of_tile(tile["_slot"].to_numpy())
        sizes, common = np.array([len(x) for x in found]), common_counts(found, one, two)
        a, b = np.nonzero(common >= similarity * (sizes[one][:, None] + sizes[two] - common) - 1e-6)
        a, b = one[a], two[b]
        if alone:
            a, b = a[a < b], b[a < b]
        links = np.bincount(a, copies[b], len(ids)) + np.bincount(b, copies[a], len(ids))
        return pd.DataFrame({"id": ids, "links": links.astype("i8"), "other": ids[least_linked(len(ids), a, b)]})

    found = written(rows.groupBy("component", "_tile_a", "_tile_b").applyInPandas(
        compare, "id bigint, links bigint, other bigint").where(F.col("links") > 0), "text-links")
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    linked = written(classes.join(links, "id", "left").join(connected_components(found, "id", "other"), "id", "left").select(
        "_p", "_q", "n", "doc_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "id").alias("_class")), "linked-texts")
    least = linked.groupBy("_class").agg(F.min("doc_id").alias("class_id"))
    named = written(linked.drop("doc_id").join(least, "_class").drop("_class"), "text-classes")
    apart = texts.where(~F.coalesce(usable, F.lit(False))).select("doc_id", F.lit(0).cast("bigint").alias("n_links"), F.col("doc_id").alias("class_id"))
    return signed.select("doc_id", "_p", "_q", "n").join(named, ["_p", "_q", "n"]).select("doc_id", "n_links", "class_id").unionByName(apart).withColumn(
        "kept", F.col("doc_id").eqNullSafe(F.col("class_id")))
