"""Seats and flights for people who already have a booking: resolving seat
conflicts, finding a flight back with room for a whole party, and moving the
bookings of flights that cannot fly.

All work by number instead of by search. The n-th person without a seat takes
the n-th free seat of the flight, and the next flight with room is looked up along
one order of all departures. So neither pairs people with seats or flights
with flights, and no flight's passengers gather in one task.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flightops.operators.booking import leg_routes
from flightops.operators.integrity import broadcast_if_small, total_before
from flightops.operators.ordering import least_after
from flightops.operators.seating import booked_flights, different_rows, flight_occupancy
from flightops.sources.tables import written

PERSON = ["person_name", "person_id", "seat_id", "price_id"]


def party_sizes(passengers: DataFrame) -> DataFrame:
    """Per booking number the count of its different passenger rows, ``party``."""
    return different_rows(passengers).groupBy("booking_number").agg(F.count(F.lit(1)).alias("party"))


def reseat_passengers(passengers: DataFrame, bookings: DataFrame, flights: DataFrame, seats: DataFrame) -> DataFrame:
    """Give everyone with a doubly held, foreign or missing seat a free one.

    One row per different passenger row whose booking names a stored flight, with
    flight_code, new_seat_id and outcome. Of those who name one seat of their flight's
    aircraft, the lowest booking keeps it (``kept``). All others get seats that nobody
    keeps (``moved``), or NULL once the flight is full (``unseated``).
    """
    owner = broadcast_if_small(seats.select("seat_id", F.col("aircraft_id").alias("_owner")), source=seats)
    people = different_rows(passengers).join(booked_flights(bookings, flights), "booking_number").join(owner, "seat_id", "left")
    # Of those who name one seat in one booking, only the first can keep it.
    first = F.row_number().over(Window.partitionBy("booking_number", "seat_id").orderBy(*PERSON)) == 1
    named = F.coalesce(F.col("_owner") == F.col("aircraft_id"), F.lit(False)) & first
    people = written(people.withColumn("_named", named).drop("_owner"), "seated-people")
    keepers = written(people.where("_named").groupBy("flight_code", "seat_id").agg(F.min("booking_number").alias("_keeper")), "seat-keepers")
    judged = written(people.join(keepers, ["flight_code", "seat_id"], "left").withColumn(
        "_keeps", F.col("_named") & F.coalesce(F.col("booking_number") == F.col("_keeper"), F.lit(False))).drop("_keeper", "_named"), "seats-judged")

    movers = written(total_before(judged.where(~F.col("_keeps")), "_turn", ["flight_code", "booking_number", *PERSON]), "people-to-move")
    wanted = movers.groupBy("flight_code", "aircraft_id").agg(F.min("_turn").alias("_first"), F.count(F.lit(1)).cast("int").alias("_movers"))
    fleet = broadcast_if_small(seats.groupBy("aircraft_id").agg(F.sort_array(F.collect_set("seat_id")).alias("_seats")), source=seats)
    # An aircraft's seats bound these lists.
    kept = keepers.groupBy("flight_code").agg(F.collect_set("seat_id").alias("_kept"))
    free = F.slice(F.array_except("_seats", F.coalesce("_kept", F.array().cast("array<bigint>"))), F.lit(1), F.col("_movers"))
    given = written(wanted.join(fleet, "aircraft_id").join(kept, "flight_code", "left").select(
        "flight_code", "_first", F.posexplode(free).alias("_at", "new_seat_id")).select(
        (F.col("_first") + F.col("_at")).alias("_turn"), "new_seat_id"), "seats-given")
    columns = [*PERSON, "booking_number", "flight_code", "new_seat_id"]
    moved = movers.join(given, "_turn", "left").select(*columns, F.when(F.col("new_seat_id").isNull(), "unseated").otherwise("moved").alias("outcome"))
    return judged.where("_keeps").withColumn("new_seat_id", F.col("seat_id")).select(*columns, F.lit("kept").alias("outcome")).unionByName(moved)


def next_flights_with_room(asked: DataFrame, offers: DataFrame) -> DataFrame:
    """For each question in ``asked`` (flight_code, party, origin, destination,
    ready_at; different in the first two) the first of ``offers`` on that route that departs
    no earlier than ready_at and has at least ``party`` vacant seats: next_code and
    next_departs_at, NULL if there is none. The lowest code wins among equal departures.

    Questions and flights with room for them are put in one order of time for each
    route and party size, and each question takes the next flight.
    """
    asked = written(asked.select("origin", "destination", "party", F.struct(
        F.col("ready_at").alias("departs_at"), F.lit(0).alias("_offer"), "flight_code").alias("_when")), "questions")
    sizes = broadcast_if_small(asked.select("origin", "destination", "party").distinct())
    offers = offers.where(F.col("departs_at").isNotNull()).join(sizes, ["origin", "destination"]).where(F.col("vacant") >= F.col("party")).select(
        "origin", "destination", "party", F.struct("departs_at", F.lit(1).alias("_offer"), "flight_code").alias("_when"))
    answers = least_after(asked.unionByName(offers), "_next", ["origin", "destination", "party"], ["_when"],
                          F.when(F.col("_when._offer") == 1, F.col("_when"))).where(F.col("_when._offer") == 0)
    return written(answers.select("_when.flight_code", "party", F.col("_next.flight_code").alias("next_code"),
                                  F.col("_next.departs_at").alias("next_departs_at")), "answers")


def offer_return_flights(bookings: DataFrame, passengers: DataFrame, flights: DataFrame, departures: DataFrame,
                         schedules: DataFrame, seats: DataFrame) -> DataFrame:
    """Per stored booking its ``party`` and the earliest flight back with room
    for all of it: return_code and departs_at, NULL if there is none.

    A flight back flies the booked flight's route the other way round, departs no earlier
    than the booked flight arrives, and has as many vacant seats as the party has
    people; the lowest code wins among equal departures. An empty party gets no offer.

    Bookings of one flight with equally many people ask one question.
    """
    legs = written(
        leg_routes(flights, schedules).where(F.col("origin").isNotNull()).join(departures, "flight_code")
        .join(flight_occupancy(flights, seats, passengers, bookings).select("flight_code", "vacant"), "flight_code"), "timed-legs")
    parties = written(bookings.select("booking_number", "flight_code").join(party_sizes(passengers), "booking_number", "left")
                      .withColumn("party", F.coalesce("party", F.lit(0)).cast("bigint")), "parties")
    asked = parties.where(F.col("party") > 0).select("flight_code", "party").distinct().join(legs, "flight_code").where(F.col("arrives_at").isNotNull())
    answers = next_flights_with_room(asked.select("flight_code", "party", F.col("destination").alias("origin"), F.col("origin").alias("destination"),
                                                  F.col("arrives_at").alias("ready_at")), legs)
    return parties.join(answers, ["flight_code", "party"], "left").select(
        "booking_number", "party", F.col("next_code").alias("return_code"), F.col("next_departs_at").alias("departs_at"))


def _take_seats(asking: pd.DataFrame, offers: pd.DataFrame) -> pd.DataFrame:
    """Move bookings, the smallest parties first, each to the first of ``offers``
    from its ``next_code`` on that still has room."""
    offers = offers.sort_values("_place")
    codes, vacant = offers["flight_code"].tolist(), offers["vacant"].to_numpy(copy=True)
    place = {code: n for n, code in enumerate(codes)}
    moved = []
    asking = asking.sort_values(["party", "booking_number"])
    for number, party, code in zip(*(asking[c].tolist() for c in ("booking_number", "party", "next_code"))):
        room = np.flatnonzero(vacant[place[code]:] >= party)
        if len(room):
            found = place[code] + int(room[0])
            vacant[found] -= party
            moved.append((number, codes[found], party))
    return pd.DataFrame(moved, columns=["booking_number", "new_code", "party"], dtype="int64")


def rebook_grounded_flights(bookings: DataFrame, passengers: DataFrame, flights: DataFrame, departures: DataFrame,
                            schedules: DataFrame, seats: DataFrame, at_once: int = 1000) -> DataFrame:
    """Move the bookings of flights without an aircraft, or with one that has no
    seats: booking_number, flight_code, ``party`` and new_code.

    new_code is the earliest flight on the route, departing no earlier than the
    booked one, that has room for the whole party after all moves; NULL if there is none.

    The flights of a route are cut into stretches of ``at_once`` flights in order of
    departure. In rounds, every booking asks for the next flight with room, and the
    stretch that holds it seats those who asked one after another. Seats only get
    fewer, so nobody it turns away could fit there later, and there are only as many rounds
    as the most stretches that fill up before one booking's eyes. A task sees one
    stretch and no more people than it has seats.
    """
    seating = flight_occupancy(flights, seats, passengers, bookings).select("flight_code", "seats", "vacant")
    legs = leg_routes(flights, schedules).where(F.col("origin").isNotNull()).join(departures, "flight_code").where(F.col("departs_at").isNotNull())
    timed = written(seating.join(legs.select("flight_code", "origin", "destination", "departs_at"), "flight_code", "left"), "flights-with-seats")
    grounded, offers = timed.where(F.col("seats") == 0), timed.where((F.col("seats") > 0) & F.col("origin").isNotNull())
    moved = bookings.select("booking_number", "flight_code").join(grounded, "flight_code").join(party_sizes(passengers), "booking_number", "left")
    moved = written(moved.select("booking_number", "flight_code", F.coalesce("party", F.lit(0)).cast("bigint").alias("party"),
                                 "origin", "destination", F.col("departs_at").alias("ready_at")), "bookings-to-move")
    route = ["origin", "destination"]
    offers = written(total_before(offers.drop("seats"), "_place", [*route, "departs_at", "flight_code"]).withColumn(
        "_stretch", F.floor(F.col("_place") / at_once)), "offers")
    stretch = [*route, "_stretch"]
    left, placed = moved.where(F.col("origin").isNotNull()), []
    while True:
        answers = next_flights_with_room(left.drop("booking_number").distinct(), offers).where(F.col("next_code").isNotNull())
        asking = written(left.join(answers.drop("next_departs_at"), ["flight_code", "party"]).join(
            offers.select(F.col("flight_code").alias("next_code"), "_stretch"), "next_code"), "bookings-asking")
        if asking.isEmpty():
            break
        # Nobody in it: any flight has room, and no seat is used up.
        placed.append(asking.where(F.col("party") == 0).select("booking_number", F.col("next_code").alias("new_code")))
        queue = written(total_before(asking.where(F.col("party") > 0), "_before", [*stretch, "party", "booking_number"], F.col("party")), "queue")
        room = offers.groupBy(*stretch).agg(F.sum("vacant").alias("_room")).join(queue.groupBy(*stretch).agg(F.min("_before").alias("_first")), stretch)
        served = queue.join(room, stretch).where(F.col("_before") - F.col("_first") < F.col("_room")).select(*stretch, "booking_number", "party", "next_code")
        asked = offers.join(room, stretch, "left_semi").select(*stretch, "flight_code", "vacant", "_place")
        seated = written(served.groupBy(*stretch).cogroup(asked.groupBy(*stretch)).applyInPandas(
            _take_seats, "booking_number bigint, new_code bigint, party bigint"), "bookings-moved")
        placed.append(seated.select("booking_number", "new_code"))
        left = written(queue.join(seated, "booking_number", "left_anti").select(*left.columns), "bookings-left")
        taken = seated.groupBy(F.col("new_code").alias("flight_code")).agg(F.sum("party").alias("_taken"))
        offers = written(offers.join(taken, "flight_code", "left").withColumn("vacant", F.col("vacant") - F.coalesce("_taken", F.lit(0))).drop("_taken"), "offers")
    found = reduce(DataFrame.unionByName, placed) if placed else moved.select("booking_number", F.col("flight_code").alias("new_code")).limit(0)
    return moved.join(found, "booking_number", "left").select("booking_number", "flight_code", "party", "new_code")
