"""Fleet planning: the fewest aircraft that fly all flights.

At every airport, departures take the aircraft that landed there, first in first
out, and a new aircraft starts only when none is on the ground. Counting landings
and departures in order of time tells which departure that is, and which landing
serves each of the others: the n-th serves the n-th. So no airport's flights
are paired or gathered, not even those of a hub that half of all flights use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightops.operators.booking import leg_routes
from flightops.operators.integrity import assign_ids, broadcast_if_small, total_before
from flightops.operators.ordering import greatest_before
from flightops.operators.rostering import timed_flights
from flightops.sources.tables import written


def follow_links(links: DataFrame) -> DataFrame:
    """Where each chain of ``links`` (id, before; NULL at the start) begins: id,
    ``first`` and the number of ``steps`` from there.

    Every round doubles the distance looked back, so a chain of a thousand takes ten.
    """
    chains = written(links.select("id", F.coalesce("before", "id").alias("first"), F.col("before").isNotNull().cast("bigint").alias("steps")), "chains")
    seen, total = None, chains.agg(F.sum("steps")).first()[0]
    while total != seen:
        further = chains.select(F.col("id").alias("first"), F.col("first").alias("_first"), F.col("steps").alias("_steps"))
        chains = written(chains.join(further, "first").select("id", F.col("_first").alias("first"), (F.col("steps") + F.col("_steps")).alias("steps")), "chains")
        seen, total = total, chains.agg(F.sum("steps")).first()[0]
    return chains


def previous_flights(legs: DataFrame) -> DataFrame:
    """For each of ``legs`` (flight_code, origin, destination, departs_at,
    arrives_at) the flight ``before`` it on its aircraft, NULL if it is the first.

    A flight may depart the moment another lands.
    """
    move = lambda airport, at, departs: legs.select(F.col(airport).alias("airport"), F.col(at).alias("at"), F.lit(departs).alias("departs"), "flight_code")
    order = ["at", "departs", "flight_code"]
    moves = move("origin", "departs_at", 1).unionByName(move("destination", "arrives_at", 0))
    counted = written(total_before(total_before(moves, "_departed", ["airport", *order], F.col("departs")), "_moved", ["airport", *order]), "airport-moves")
    # Both counts run on through all airports, so each airport starts from its least.
    starts = broadcast_if_small(counted.groupBy("airport").agg(F.min("_departed").alias("_departed0"), F.min("_moved").alias("_moved0")))
    departed = F.col("_departed") - F.col("_departed0")
    counted = counted.join(starts, "airport").select("airport", *order, departed.alias("departed"), (F.col("_moved") - F.col("_moved0") - departed).alias("landed"))
    short = F.col("departed") + 1 - F.col("landed")
    counted = greatest_before(counted, "_short", ["airport"], order, F.when(F.col("departs") == 1, short))
    # Aircraft that started here so far: the most that departures ever exceeded landings by.
    turns = written(counted.withColumn("started", F.greatest(F.lit(0), "_short")).select(
        "airport", "departs", "flight_code", F.when(F.col("departs") == 0, F.col("landed")).when(
            short <= F.col("started"), F.col("departed") - F.col("started")).alias("turn")), "aircraft-turns")
    landings = turns.where(F.col("departs") == 0).select("airport", "turn", F.col("flight_code").alias("before"))
    return turns.where(F.col("departs") == 1).join(landings, ["airport", "turn"], "left").select("flight_code", "before")


def smallest_fleet(flights: DataFrame, departures: DataFrame, schedules: DataFrame) -> DataFrame:
    """Assign every flight that has a route and arrives after it departs to an
    aircraft: flight_code, plane and leg_no, both numbered from 1.

    Each aircraft takes off where it last landed, no earlier than that, and there are
    as few aircraft as possible. They may start and end anywhere.
    """
    legs = written(timed_flights(flights, departures).join(leg_routes(flights, schedules).where(F.col("origin").isNotNull()), "flight_code"), "timed-legs")
    chains = follow_links(previous_flights(legs).select(F.col("flight_code").alias("id"), "before"))
    planes = assign_ids(chains.where(F.col("steps") == 0).select("first"), "plane", ["first"], 1)
    return chains.join(planes, "first").select(F.col("id").alias("flight_code"), "plane", (F.col("steps") + 1).alias("leg_no"))
