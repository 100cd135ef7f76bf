"""Integrity audits of the stored reservation tables.

Each audit lists or counts rows that break a key or a link. They are what a
row store would have refused at write time, found after the fact over whole
tables with anti-joins and grouped counts.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightops.functions import BOOKING_KEY_COLS, booking_key, complete
from flightops.operators.admission import route_summary
from flightops.operators.integrity import broadcast_if_small, in_even_parts

PASSENGER_COLUMNS = ["person_name", "person_id", "seat_id", "price_id", "booking_number"]


def orphan_bookings(bookings: DataFrame, flights: DataFrame) -> DataFrame:
    """Stored bookings whose flight_code is NULL or not a stored flight."""
    return bookings.join(flights.select("flight_code"), "flight_code", "left_anti").select(
        "booking_number", "flight_code"
    )


def orphan_passengers(passengers: DataFrame, bookings: DataFrame) -> DataFrame:
    """Passenger rows whose booking_number is NULL or not a stored booking."""
    return passengers.join(bookings.select("booking_number"), "booking_number", "left_anti").select(
        *PASSENGER_COLUMNS
    )


def double_booked_seats(passengers: DataFrame, bookings: DataFrame) -> DataFrame:
    """(flight, seat) pairs with two or more distinct holders; a holder is a
    distinct (booking_number, person_name, person_id), NULL a value."""
    seated = passengers.where(F.col("seat_id").isNotNull() & F.col("booking_number").isNotNull()).select(
        "booking_number", "seat_id", "person_name", "person_id")
    held = in_even_parts(seated, passengers, "booking_number").join(
        bookings.where(F.col("flight_code").isNotNull()).select("booking_number", "flight_code"), "booking_number"
    )
    holders = held.select("flight_code", "seat_id", "booking_number", "person_name", "person_id").distinct()
    return holders.groupBy("flight_code", "seat_id").agg(F.count(F.lit(1)).alias("holders")).where(
        F.col("holders") >= 2
    )


def seats_off_aircraft(passengers: DataFrame, bookings: DataFrame, flights: DataFrame, seats: DataFrame) -> DataFrame:
    """Passenger rows seated on a seat that is not on their flight's aircraft."""
    on_flight = (
        passengers.where(F.col("seat_id").isNotNull())
        .join(bookings.select("booking_number", "flight_code"), "booking_number")
        .join(flights.where(F.col("aircraft_id").isNotNull()).select("flight_code", "aircraft_id"), "flight_code")
    )
    seat_map = broadcast_if_small(seats.select("seat_id", "aircraft_id"), source=seats)
    return on_flight.join(seat_map, ["seat_id", "aircraft_id"], "left_anti").select(
        *PASSENGER_COLUMNS, "flight_code", "aircraft_id"
    )


def booking_key_groups(bookings: DataFrame) -> DataFrame:
    """Stored bookings with complete natural keys, each with ``copies`` (the
    bookings sharing its key) and ``first_booking_number``."""
    keyed = bookings.select(
        "booking_number", *booking_key("flight_code", "time_of_booking", "card_issued_by", "cardholders_name")
    ).where(complete(BOOKING_KEY_COLS))
    groups = keyed.groupBy(*BOOKING_KEY_COLS).agg(
        F.count(F.lit(1)).alias("copies"), F.min("booking_number").alias("first_booking_number")
    )
    return keyed.join(groups, BOOKING_KEY_COLS)


def duplicate_booking_keys(bookings: DataFrame) -> DataFrame:
    """Bookings whose natural key occurs on two or more bookings."""
    return booking_key_groups(bookings).where(F.col("copies") >= 2).select(
        "booking_number", "copies", "first_booking_number"
    )


def duplicate_passenger_rows(passengers: DataFrame) -> DataFrame:
    """Distinct passenger rows stored two or more times, with ``copies``."""
    return passengers.groupBy(*PASSENGER_COLUMNS).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") >= 2)


def _rule(table: str, check: str, violations: DataFrame) -> DataFrame:
    """One audit row from a one-row frame holding ``violations``."""
    return violations.select(
        F.lit(table).alias("table_name"), F.lit(check).alias("check_name"),
        F.coalesce(F.col("violations"), F.lit(0)).cast("bigint").alias("violations"),
    )


def _count(df: DataFrame) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("violations"))


def integrity_audit(flights: DataFrame, schedules: DataFrame, schedule_weekdays: DataFrame, seats: DataFrame,
                    bookings: DataFrame, passengers: DataFrame) -> DataFrame:
    """One row per rule with the number of offending rows, zeros included."""
    numbers = broadcast_if_small(schedules.select("flight_number").distinct(), source=schedules)
    aircraft = broadcast_if_small(seats.select("aircraft_id").distinct(), source=seats)
    seat_ids = seats.select("seat_id").distinct()
    conflicting = route_summary(schedules).where(F.col("routes") > 1).select("flight_number")
    dup_flights = (
        flights.where(F.col("flight_number").isNotNull() & F.col("flight_date").isNotNull())
        .groupBy("flight_number", "flight_date").agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > 1).agg(F.sum("n").alias("violations"))
    )
    rules = [
        _rule("flights", "unknown_flight_number", _count(flights.join(numbers, "flight_number", "left_anti"))),
        _rule("flights", "unknown_aircraft", _count(flights.join(aircraft, "aircraft_id", "left_anti"))),
        _rule("flights", "duplicate_number_date", dup_flights),
        _rule("schedule_weekdays", "unknown_flight_number",
              _count(schedule_weekdays.join(numbers, "flight_number", "left_anti"))),
        _rule("flight_schedules", "conflicting_route",
              _count(schedules.join(broadcast_if_small(conflicting, source=schedules), "flight_number",
                                    "left_semi"))),
        _rule("bookings", "unknown_flight",
              _count(bookings.join(flights.select("flight_code"), "flight_code", "left_anti"))),
        _rule("passengers", "unknown_booking",
              _count(passengers.join(bookings.select("booking_number"), "booking_number", "left_anti"))),
        _rule("passengers", "unknown_seat", _count(passengers.join(seat_ids, "seat_id", "left_anti"))),
        _rule("passengers", "repeated_row",
              passengers.groupBy(*PASSENGER_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
              .agg(F.sum(F.col("n") - 1).alias("violations"))),
        _rule("bookings", "repeated_key",
              booking_key_groups(bookings).where(F.col("booking_number") != F.col("first_booking_number"))
              .agg(F.count(F.lit(1)).alias("violations"))),
    ]
    return reduce(DataFrame.unionByName, rules)
