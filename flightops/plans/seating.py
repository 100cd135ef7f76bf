"""Seat search jobs over a folder of stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightops.operators import seating
from flightops.sources import read_table


def _tables(spark: SparkSession, root: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, root, n) for n in names]


def occupied_seats(spark: SparkSession, root: str) -> DataFrame:
    passengers, bookings = _tables(spark, root, "passengers", "bookings")
    return seating.occupied_seats(passengers, bookings)


def vacant_seats(spark: SparkSession, root: str) -> DataFrame:
    flights, seats, passengers, bookings = _tables(spark, root, "flights", "aircraft_seats", "passengers", "bookings")
    return seating.vacant_seats(flights, seats, seating.occupied_seats(passengers, bookings))


def adjacent_seat_pairs(spark: SparkSession, root: str) -> DataFrame:
    flights, seats, passengers, bookings = _tables(spark, root, "flights", "aircraft_seats", "passengers", "bookings")
    return seating.free_pairs(flights, seats, seating.occupied_seats(passengers, bookings))


def adjacent_seat_pairs_disjoint(spark: SparkSession, root: str) -> DataFrame:
    flights, seats, passengers, bookings = _tables(spark, root, "flights", "aircraft_seats", "passengers", "bookings")
    vacant = seating.vacant_seat_lists(flights, seats, seating.occupied_seats(passengers, bookings))
    pairs = seating.adjacent_seat_pairs(vacant, pairing="disjoint")
    return pairs.select("flight_code", "first_seat", "second_seat")


def resolve_flights(spark: SparkSession, root: str) -> DataFrame:
    requests, flights = _tables(spark, root, "seat_requests", "flights")
    return seating.resolve_flights(requests, flights).select(
        "request_id", "flight_code", "aircraft_id", "matches", "reason"
    )


def first_seat_pair(spark: SparkSession, root: str) -> DataFrame:
    tables = _tables(spark, root, "seat_requests", "flights", "aircraft_seats", "passengers", "bookings")
    return seating.first_seat_pair(*tables)


def first_seat_pair_as_written(spark: SparkSession, root: str) -> DataFrame:
    tables = _tables(spark, root, "seat_requests", "flights", "aircraft_seats", "passengers", "bookings")
    return seating.first_seat_pair(*tables, pairing="disjoint")


def mode_filtered_seat_pairs(spark: SparkSession, root: str) -> DataFrame:
    tables = _tables(spark, root, "seat_requests", "flights", "aircraft_seats", "passengers", "bookings")
    return seating.mode_filtered_seat_pairs(*tables)


def seat_pair_counts_per_flight(spark: SparkSession, root: str) -> DataFrame:
    flights, seats, passengers, bookings = _tables(spark, root, "flights", "aircraft_seats", "passengers", "bookings")
    return seating.seat_pair_counts_per_flight(flights, seats, seating.occupied_seats(passengers, bookings))


def flight_occupancy(spark: SparkSession, root: str) -> DataFrame:
    tables = _tables(spark, root, "flights", "aircraft_seats", "passengers", "bookings")
    return seating.flight_occupancy(*tables)
