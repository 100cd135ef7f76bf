"""Seating people who travel together side by side.

The larger parties of a flight choose first, each taking the shortest row of free
neighbouring seats that holds it. A task sees one flight's seats and no more
parties than these can serve, however many people booked the flight.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flightops.operators.integrity import broadcast_if_small, total_before
from flightops.operators.rebooking import PERSON, party_sizes
from flightops.operators.seating import booked_flights, different_rows
from flightops.sources.tables import written


def seat_runs(seats: DataFrame) -> DataFrame:
    """Per aircraft its unbroken runs of neighbouring seats, as the arrays
    ``starts`` (lowest seat) and ``lengths``, and its number of ``seats``.

    Seats are neighbours if their ids differ by one and they share a row. A seat
    without a row has no neighbours.
    """
    alone = F.when(F.col("seat_row").isNull(), F.col("seat_id"))
    place = F.row_number().over(Window.partitionBy("aircraft_id", "seat_row").orderBy("seat_id"))
    runs = seats.withColumn("_run", F.col("seat_id") - place).groupBy("aircraft_id", "seat_row", "_run", alone.alias("_alone")).agg(
        F.min("seat_id").alias("start"), F.count(F.lit(1)).alias("length"))
    run = F.sort_array(F.collect_list(F.struct("start", "length")))
    return runs.groupBy("aircraft_id").agg(run["start"].alias("starts"), run["length"].alias("lengths"), F.sum("length").alias("seats"))


def seat_parties(parties: list[int], starts: list[int], lengths: list[int]) -> Iterator[tuple[list[int], bool]]:
    """Seats for each of ``parties`` (sizes, the largest first), and whether they
    are one run. A party that fits no run takes the longest ones, and what is left
    once the flight is full."""
    runs = sorted(zip(lengths, starts))
    for party in parties:
        together = bool(runs) and runs[-1][0] >= party
        given: list[int] = []
        while runs and len(given) < party:
            missing = party - len(given)
            length, start = runs.pop(min(bisect_left(runs, (missing,)), len(runs) - 1))
            given += range(start, start + min(length, missing))
            if length > missing:
                insort(runs, (length - missing, start + missing))
        yield given, together


def _seat_flights(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for flights in batches:
        rows = []
        for parties, numbers, starts, lengths in zip(*(flights[c] for c in ("parties", "numbers", "starts", "lengths"))):
            rows += [(number, seats, together) for number, (seats, together) in zip(numbers, seat_parties(parties, starts, lengths))]
        yield pd.DataFrame(rows, columns=["booking_number", "_seats", "_together"])


def seat_whole_parties(passengers: DataFrame, bookings: DataFrame, flights: DataFrame, seats: DataFrame) -> DataFrame:
    """Seat every flight afresh: one row per different passenger row whose booking
    names a stored flight, with flight_code, new_seat_id and ``together``.

    The people of one booking are a party. new_seat_id is NULL only once the
    flight is full. ``together`` tells whether the whole party sits in one run; it is
    false only if parties of the same or larger size left no run long enough.
    """
    parties = party_sizes(passengers).join(booked_flights(bookings, flights), "booking_number")
    parties = written(total_before(parties.withColumn("_rank", -F.col("party")), "_served", ["flight_code", "_rank", "booking_number"], F.col("party")), "parties")
    # Of a flight, only parties that come before its seats run out.
    starts = parties.groupBy("flight_code").agg(F.min("_served").alias("_start"))
    maps = broadcast_if_small(seat_runs(seats), source=seats)
    seated = parties.join(starts, "flight_code").join(maps, "aircraft_id").where(F.col("_served") - F.col("_start") < F.col("seats"))
    queue = F.sort_array(F.collect_list(F.struct("_rank", "booking_number", "party")))
    seated = seated.groupBy("flight_code", "aircraft_id").agg(queue.alias("_queue")).join(maps, "aircraft_id").select(
        F.col("_queue.party").alias("parties"), F.col("_queue.booking_number").alias("numbers"), "starts", "lengths")
    given = written(seated.mapInPandas(_seat_flights, "booking_number bigint, _seats array<bigint>, _together boolean"), "seats-given")
    # The n-th person of a party takes its n-th seat.
    turn = F.row_number().over(Window.partitionBy("booking_number").orderBy(*PERSON))
    people = different_rows(passengers).withColumn("_turn", turn)
    return people.join(parties.select("booking_number", "flight_code").join(given, "booking_number", "left"), "booking_number").select(
        *PERSON, "booking_number", "flight_code", F.get("_seats", F.col("_turn") - 1).alias("new_seat_id"),
        F.coalesce("_together", F.lit(False)).alias("together"))
