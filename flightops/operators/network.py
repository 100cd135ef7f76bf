"""Graph jobs: airports reachable over scheduled legs, and travel parties
linked through shared bookings.

Both are iterations of joins and grouped minimums. The route network is
fixed reference data and stays small; the travel-party graph grows with the
passengers table, so each round of it is written to the shared folder, and the
loop stops when no link is left.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from random import Random

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightops.operators.admission import route_summary
from flightops.operators.integrity import broadcast_if_small, in_even_parts
from flightops.sources.tables import written


def route_legs(schedules: DataFrame) -> DataFrame:
    """Directed legs (origin, destination) of every flight number with one
    complete route, upper-cased."""
    return route_summary(schedules).where(F.col("origin").isNotNull()).select("origin", "destination").distinct()


def reachable_destinations(schedules: DataFrame, max_legs: int = 3) -> DataFrame:
    """Every (origin, destination) of different airports joined by a chain of
    1 to ``max_legs`` legs, with the fewest legs needed."""
    legs = broadcast_if_small(route_legs(schedules), source=schedules)
    frontier = legs.select("origin", "destination", F.lit(1).alias("legs"))
    found = [frontier]
    for n in range(2, max_legs + 1):
        step = legs.select(F.col("origin").alias("_via"), F.col("destination").alias("_next"))
        frontier = (
            frontier.join(step, frontier["destination"] == step["_via"])
            .select("origin", F.col("_next").alias("destination"), F.lit(n).alias("legs"))
            .distinct()
        )
        found.append(frontier)
    paths = reduce(DataFrame.unionByName, found)
    return paths.where(F.col("origin") != F.col("destination")).groupBy("origin", "destination").agg(
        F.min("legs").cast("int").alias("min_legs")
    )


def _reordered(c: Column, turn: int) -> Column:
    """A bigint with its bits rotated and some of them flipped, differently in
    each ``turn``: distinct numbers stay distinct, but their order changes.
    Turn 0 changes nothing."""
    rotated = F.shiftleft(c, 23 * turn % 64).bitwiseOR(F.shiftrightunsigned(c, -23 * turn % 64))
    return rotated.bitwiseXOR(F.lit(_flips(turn)))


def _restored(c: Column, turn: int) -> Column:
    """The number that ``_reordered`` turned into ``c``."""
    flipped = c.bitwiseXOR(F.lit(_flips(turn)))
    return F.shiftrightunsigned(flipped, 23 * turn % 64).bitwiseOR(F.shiftleft(flipped, -23 * turn % 64))


def _flips(turn: int) -> int:
    return Random(turn).getrandbits(63) if turn else 0


def _least_linked(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Union-find over links ``_u``, ``_v``: each id with the least one linked to it."""
    above: dict[int, int] = {}

    def top(x: int) -> int:
        while (y := above.setdefault(x, x)) != x:
            above[x] = x = above[y]
        return x

    for batch in batches:
        for a, b in zip(batch["_u"].tolist(), batch["_v"].tolist()):
            a, b = top(a), top(b)
            above[max(a, b)] = min(a, b)
    yield pd.DataFrame({"_u": list(above), "_to": [top(x) for x in above]}, dtype="int64")


def connected_components(links: DataFrame, left: str, right: str, one_task_links: int = 100_000) -> DataFrame:
    """The connected components of a graph given by its links.

    ``left`` and ``right`` are bigint columns of ``links``, in either order
    and repeated at will. Returns ``id`` and ``component``, the least id of
    its component, for every id on a link to another id; ids that are NULL or
    linked only with themselves are not returned.

    Every round merges each id into the least of itself and its neighbours
    and keeps the links between different merged ids. The ids are reordered
    each round, so that on average a fixed share of those left disappears
    whatever the shape of the graph: the rounds grow with the logarithm of
    the longest chain, and the tables shrink from round to round. Afterwards
    the merges are followed from the last round back to the first. Least
    neighbours combine before the shuffle, so an id with links to a large
    share of all others does not gather them in one task. Once no more than
    ``one_task_links`` links are left, one task joins them up.
    """
    links = written(
        links.select(F.least(left, right).alias("_u"), F.greatest(left, right).alias("_v"))
        .where(F.col(left).isNotNull() & F.col(right).isNotNull() & (F.col("_u") != F.col("_v"))).distinct(), "links")
    merges = []
    while left_over := links.count():
        if left_over <= one_task_links:
            merges.append(written(links.coalesce(1).mapInPandas(_least_linked, "_u bigint, _to bigint"), "merged"))
            break
        # Turn 0 keeps the order: a star around its least id is done at once.
        turn = len(merges)
        both = links.unionAll(links.select("_v", "_u"))
        least = both.groupBy("_u").agg(F.min(_reordered(F.col("_v"), turn)).alias("_n"))
        merged = written(
            least.select("_u", _restored(F.least("_n", _reordered(F.col("_u"), turn)), turn).alias("_to")), "merged")
        merges.append(merged)
        links = written(
            links.join(merged.withColumnRenamed("_to", "_a"), "_u")
            .join(merged.select(F.col("_u").alias("_v"), F.col("_to").alias("_b")), "_v")
            .where(F.col("_a") != F.col("_b"))
            .select(F.least("_a", "_b").alias("_u"), F.greatest("_a", "_b").alias("_v")).distinct(), "links")
    if not merges:
        return links.select(F.col("_u").alias("id"), F.col("_v").alias("component"))
    found = merges[-1]
    for merged in reversed(merges[:-1]):
        later = found.select(F.col("_u").alias("_to"), F.col("_to").alias("_last"))
        found = merged.join(later, "_to", "left").select("_u", F.coalesce("_last", "_to").alias("_to"))
    if len(merges) > 1:
        least = found.groupBy("_to").agg(F.min("_u").alias("_least"))
        found = found.join(least, "_to").select("_u", F.col("_least").alias("_to"))
    return found.select(F.col("_u").alias("id"), F.col("_to").alias("component"))


def travel_party_components(passengers: DataFrame, large_party: int = 100_000) -> DataFrame:
    """Connected components of person ids linked by sharing a booking.

    Ids are numbered, each booking links its ids with the least of them, and
    ``connected_components`` does the rest. ``component`` is the least person
    id of the party and ``size`` the number of ids in it; an id without a
    booking is a party of its own. Parties of more than ``large_party`` ids
    are named without bringing their people together.
    """
    seats = passengers.where(F.col("person_id").isNotNull()).select("person_id", "booking_number")
    people = written(
        seats.select("person_id").distinct().withColumn("_id", F.monotonically_increasing_id()), "people")
    booked = written(
        seats.where(F.col("booking_number").isNotNull()).distinct().join(people, "person_id")
        .select("booking_number", "_id"), "booked")
    booked = in_even_parts(booked, booked, "booking_number")
    first = booked.groupBy("booking_number").agg(F.min("_id").alias("_first"))
    parties = connected_components(booked.join(first, "booking_number"), "_id", "_first")
    everyone = written(
        people.join(parties, people["_id"] == parties["id"], "left")
        .select("person_id", F.coalesce("component", "_id").alias("_party")), "parties")
    named = written(
        everyone.groupBy("_party").agg(F.min("person_id").alias("component"), F.count(F.lit(1)).alias("size")), "party-names")
    # A placeholder id can link most people into one party, which a join by party would
    # gather in one task. Few parties can be that large, so those are sent to the people.
    large = F.broadcast(named.where(F.col("size") > large_party))
    in_large = everyone.join(large, "_party")
    others = everyone.join(large.select("_party"), "_party", "left_anti").join(named.where(F.col("size") <= large_party), "_party")
    return in_large.unionByName(others).select("person_id", "component", "size")
