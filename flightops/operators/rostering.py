"""Rostering: crews for all flights, nobody on two at once.

Time is cut into slices at least twice as long as the longest flight. The flights in the
air at the end of a slice all overlap each other and none of those at another
slice's end, so they get their crews first, simply by number. Then the slices
no longer depend on each other: each serves its flights in order of departure
with whoever is free until the flight has landed. A task sees one
slice's flights and the number of employees, never the employees themselves.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from heapq import heappop, heappush

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flightops.functions import fold_trim, microseconds
from flightops.operators.integrity import assign_ids

# The places of a crew by position, in order.
CREW = {"Captain": 1, "First Officer": 1, "Cabin Crew": 10}
# Flights of a slice, about, unless more of them depart within twice the longest flight.
SLICE_FLIGHTS = 2_000
ALWAYS = 1 << 62


def timed_flights(flights: DataFrame, departures: DataFrame) -> DataFrame:
    """Stored flights that arrive after they depart: flight_code, departs_at, arrives_at."""
    return flights.select("flight_code").join(departures, "flight_code").where(F.col("arrives_at") > F.col("departs_at"))


def staff_slice(flights: pd.DataFrame, places: int, staff: int) -> np.ndarray:
    """Employees (numbers below ``staff``, or -1) for the ``places`` of each flight.

    ``flights`` has departs, arrives, turn and mine, in order of departure. A
    flight with a turn is in the air at the slice's start, or at its end if it is
    mine; flight number t of those has the employees from ``places`` * t on.
    """
    crews = np.full((len(flights), places), -1)
    until: dict[int, int] = {}
    busy: list[tuple[int, int]] = []  # landing time and employee
    unseen = 0
    columns = [flights[c].tolist() for c in ("departs", "arrives", "turn", "mine")]
    for at, (departs, arrives, turn, mine) in enumerate(zip(*columns)):
        if turn >= 0:
            crew = range(min(staff, places * turn), min(staff, places * turn + places))
            crews[at, : len(crew)] = crew
            unseen = max(unseen, crew.stop)
            for who in crew:
                if mine:
                    until[who] = departs
                else:
                    heappush(busy, (arrives, who))
    taken = {who for _, who in busy}
    free = sorted((end, who) for who, end in until.items() if who not in taken)
    for at, (departs, arrives, turn, _) in enumerate(zip(*columns)):
        if turn >= 0:
            continue
        while busy and busy[0][0] <= departs:
            who = heappop(busy)[1]
            insort(free, (until.get(who, ALWAYS), who))
        for place in range(places):
            # Whoever must leave soonest after the landing; then somebody new.
            fit = bisect_left(free, (arrives, -1))
            if fit < len(free):
                who = free.pop(fit)[1]
            elif unseen < staff:
                who, unseen = unseen, unseen + 1
            else:
                break
            crews[at, place] = who
            heappush(busy, (arrives, who))
    return crews


def roster_crews(flights: DataFrame, departures: DataFrame, employees: DataFrame, crew: dict[str, int] | None = None) -> DataFrame:
    """Fill the places of every flight of ``timed_flights`` with employees of
    their position (compared without case and surrounding spaces).

    Returns flight_code, place (from 1), position and employee_id. Nobody has two
    places on a flight or serves on two that overlap; flights overlap if each departs
    before the other arrives. A place is NULL only if everyone of its position serves
    on that flight or an overlapping one.
    """
    crew = crew or CREW
    timed = timed_flights(flights, departures).select(
        "flight_code", microseconds("departs_at").alias("departs"), microseconds("arrives_at").alias("arrives"))
    first, last, longest, number = timed.agg(
        F.min("departs"), F.max("departs"), F.max(F.col("arrives") - F.col("departs")), F.count(F.lit(1))).first()
    length = max(2 * longest, (last - first) * SLICE_FLIGHTS // number) if number else 1
    slice_of = lambda c: F.floor((c - F.lit(first or 0)) / F.lit(length)).cast("bigint")
    sliced = timed.withColumn("slice", slice_of(F.col("departs")))
    over = slice_of(F.col("arrives") - 1) > F.col("slice")
    turns = sliced.where(over).withColumn("turn", F.row_number().over(Window.partitionBy("slice").orderBy("flight_code")) - 1)
    seen = sliced.where(~over).select("*", F.lit(-1).alias("turn"), F.lit(True).alias("mine")).unionByName(turns.select(
        *sliced.columns, "turn", F.explode(F.array(F.lit(True), F.lit(False))).alias("mine"))
        .withColumn("slice", F.when(F.col("mine"), F.col("slice")).otherwise(F.col("slice") + 1)))

    position = fold_trim("position")
    able = employees.select("employee_id", position.alias("_position")).where(F.col("_position").isin([p.lower() for p in crew]))
    numbered = assign_ids(able, "_number", ["_position", "employee_id"], 0)
    # One row for each position.
    staff = {r[0]: (r[1], r[2]) for r in numbered.groupBy("_position").agg(F.min("_number"), F.count(F.lit(1))).collect()}

    def fill(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["departs", "flight_code"])
        crews = []
        for name, places in crew.items():
            start, number = staff.get(name.lower(), (0, 0))
            found = staff_slice(group, places, number)
            crews.append(np.where(found >= 0, found + start, -1))
        mine = group["mine"].to_numpy()
        return pd.DataFrame({"flight_code": group["flight_code"].to_numpy()[mine], "crew": pd.Series(np.concatenate(crews, 1)[mine].tolist(), dtype=object)})

    names = F.array(*[F.lit(name) for name, places in crew.items() for _ in range(places)])
    places = seen.groupBy("slice").applyInPandas(fill, "flight_code bigint, crew array<bigint>").select(
        "flight_code", F.posexplode("crew").alias("_at", "_number"))
    return places.join(numbered.drop("_position"), "_number", "left").select(
        "flight_code", (F.col("_at") + 1).cast("int").alias("place"), F.get(names, F.col("_at")).alias("position"), "employee_id")
