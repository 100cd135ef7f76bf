"""Earliest connections: how else to get where a flight goes, should it not fly.

For every flight and every airport worth going on to from it, a table keeps the
earliest arrival there. Each round looks up the best onward flight after each
landing, so journeys grow by one flight a round, until no arrival gets earlier.

The route network decides beforehand which airports are worth going on to. A
journey that returns to where it began is never better than one that waits there,
so in a network around a hub few pairs are left, and the table grows with the
flights, not with flights times airports.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightops.functions import microseconds
from flightops.operators.booking import leg_routes
from flightops.operators.integrity import broadcast_if_small
from flightops.operators.network import route_legs
from flightops.operators.ordering import least_after
from flightops.operators.rostering import timed_flights
from flightops.sources.tables import written


def onward_targets(routes: set[tuple[str, str]]) -> list[tuple[str, str, str]]:
    """All (origin, via, target) such that a journey between the ends of some
    route may fly from origin to via, to reach target from there without
    passing through origin again."""
    following: dict[str, list[str]] = {}
    for origin, destination in sorted(routes):
        following.setdefault(origin, []).append(destination)

    def reached(start: str, without: str) -> set[str]:
        seen, left = set(), [start]
        while left:
            for airport in following.get(left.pop(), []):
                if airport not in seen:
                    seen.add(airport)
                    if airport != without:
                        left.append(airport)
        return seen

    beyond = {(origin, via): reached(via, origin) for origin, via in routes if origin != via}
    found, wanted, left = [], set(routes), sorted(routes)
    while left:
        origin, target = left.pop()
        for via in following.get(origin, []):
            if via == target or target in beyond.get((origin, via), ()):
                found.append((origin, via, target))
                if via != target and (via, target) not in wanted:
                    wanted.add((via, target))
                    left.append((via, target))
    return found


def journey(arrives_at: Column, codes: Column) -> Column:
    """A journey that starts with the row's flight. The least one arrives first, and starts last among those."""
    return F.struct(arrives_at.alias("arrives_at"), (-microseconds("departs_at")).alias("_early"),
                    F.col("departs_at"), codes.alias("codes"))


def earliest_journeys(legs: DataFrame, schedules: DataFrame) -> DataFrame:
    """For each of ``legs`` (flight_code, origin, destination, departs_at, arrives_at)
    and each ``target`` worth going on to, the ``best`` journey that starts with it."""
    # The route network is fixed reference data: one row per pair of airports with a flight number.
    targets = onward_targets({(r["origin"], r["destination"]) for r in route_legs(schedules).collect()})
    targets = broadcast_if_small(legs.sparkSession.createDataFrame(targets, "origin string, destination string, target string"))
    own = journey(F.col("arrives_at"), F.array("flight_code"))
    journeys = written(legs.join(targets, ["origin", "destination"]).withColumn(
        "best", F.when(F.col("destination") == F.col("target"), own)), "journeys")
    there = F.col("destination") == F.col("target")
    direct, onward = journeys.where(there), journeys.where(~there)
    changed = onward.limit(1).count()
    while changed:
        # Landings come before departures of the same moment: they can still be caught.
        departures = direct.unionByName(onward).where(F.col("best").isNotNull()).select(
            F.col("origin").alias("_at"), "target", F.col("departs_at").alias("_when"), F.lit(1).alias("_departs"), "flight_code", F.col("best").alias("_onward"))
        landings = onward.withColumns({"_at": F.col("destination"), "_when": F.col("arrives_at"), "_departs": F.lit(0)})
        looked_up = least_after(landings.unionByName(departures, allowMissingColumns=True), "_next", ["_at", "target"],
                                ["_when", "_departs", "flight_code"], F.col("_onward")).where(F.col("_departs") == 0)
        longer = journey(F.col("_next.arrives_at"), F.concat(F.array("flight_code"), F.col("_next.codes")))
        sooner = F.col("_next").isNotNull() & (F.col("best").isNull() | (F.col("_next.arrives_at") < F.col("best.arrives_at")))
        found = written(looked_up.withColumns({"_sooner": sooner, "best": F.when(sooner, longer).otherwise(F.col("best"))}).select(
            *journeys.columns, "_sooner"), "journeys")
        changed = found.where("_sooner").count()
        onward = found.drop("_sooner")
    return direct.unionByName(onward).where(F.col("best").isNotNull())


def earliest_connections(flights: DataFrame, departures: DataFrame, schedules: DataFrame) -> DataFrame:
    """The earliest other way to each flight's destination: flight_code, departs_at,
    arrives_at, and the flights of the journey in order as ``codes``.

    One row per flight that has a route and arrives after it departs. The journey
    has one or more other flights, starts no earlier than the flight itself, and each
    next flight departs no earlier than the last one landed. It arrives as early as
    possible, and starts as late as that allows. Without any, its columns are NULL.
    """
    legs = written(timed_flights(flights, departures).join(
        leg_routes(flights, schedules).where(F.col("origin").isNotNull()).drop("routes"), "flight_code"), "timed-legs")
    journeys = earliest_journeys(legs, schedules).withColumn("_turned", -F.col("flight_code"))
    # Flights that leave at the same moment stand on both sides of this one, so look both ways among them.
    for out, turn in (("_one", "flight_code"), ("_other", "_turned")):
        journeys = least_after(journeys, out, ["origin", "target"], ["departs_at", turn], F.col("best"))
    other = F.least("_one", "_other")
    return journeys.where(F.col("destination") == F.col("target")).select(
        "flight_code", other["departs_at"].alias("departs_at"), other["arrives_at"].alias("arrives_at"), other["codes"].alias("codes"))
