"""Repair of stored reservations: bookings made twice, passenger rows stored
twice, and rows whose flight or booking is missing."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flightops.functions import BOOKING_KEY_COLS, booking_key, complete
from flightops.operators.integrity import broadcast_if_small
from flightops.sources.tables import written


class Judged(NamedTuple):
    """``bookings`` with status and kept_as, and ``passengers`` with kept_as,
    the booking they now belong to; NULL if they belong to none. ``passengers`` that
    belong to one are there once per stored booking, and ``shared`` tells whether
    other bookings may bring the same row."""

    bookings: DataFrame
    passengers: DataFrame


def judge_reservations(bookings: DataFrame, passengers: DataFrame, flights: DataFrame) -> Judged:
    """Decide for every stored row whether it stays.

    A booking without a stored flight is ``quarantined``. Of bookings with equal
    flight, time, issuer and holder (card fields without case, NULL equal to nothing) the
    lowest number is ``kept``, and the others are ``merged`` into it. Passenger
    rows follow their booking; those without one are left alone.

    Only the exceptions are looked up, flights that are not stored and keys that
    several bookings have, and passengers are moved once.
    """
    unknown = written(bookings.select("flight_code").where(F.col("flight_code").isNotNull()).distinct().join(
        flights.select("flight_code"), "flight_code", "left_anti"), "unknown-flights")
    key = booking_key("flight_code", "time_of_booking", "card_issued_by", "cardholders_name")
    # Written out, so that the join can split a key that many bookings share.
    firsts = written(bookings.select("booking_number", *key).where(complete(BOOKING_KEY_COLS)).groupBy(*BOOKING_KEY_COLS).agg(
        F.min("booking_number").alias("_first"), F.count(F.lit(1)).alias("_copies")).where(F.col("_copies") > 1).drop("_copies"), "first-bookings")
    found = bookings.join(broadcast_if_small(unknown).withColumn("_unknown", F.lit(True)), "flight_code", "left").join(
        firsts, [part == F.col(name) for part, name in zip(key, BOOKING_KEY_COLS)], "left")
    kept_as = F.when(F.col("flight_code").isNotNull() & F.col("_unknown").isNull(), F.coalesce("_first", "booking_number"))
    judged = found.withColumn("kept_as", kept_as).withColumn("shared", F.col("_first").isNotNull()).withColumn(
        "status", F.when(F.col("kept_as").isNull(), "quarantined").when(F.col("kept_as") == F.col("booking_number"), "kept").otherwise("merged"))
    judged = written(judged.select(*bookings.columns, "status", "kept_as", "shared"), "judged-bookings")

    columns = passengers.columns
    booked = passengers.where(F.col("booking_number").isNotNull()).join(
        judged.select("booking_number", "kept_as", "shared"), "booking_number", "left")
    copy = F.row_number().over(Window.partitionBy("booking_number", *(c for c in columns if c != "booking_number"), "kept_as").orderBy(F.desc("shared")))
    people = written(booked.withColumn("_copy", copy).where(F.col("kept_as").isNull() | (F.col("_copy") == 1)).select(
        *columns, "kept_as", "shared"), "judged-passengers")
    unbooked = passengers.where(F.col("booking_number").isNull()).select(
        *columns, F.lit(None).cast("bigint").alias("kept_as"), F.lit(False).alias("shared"))
    return Judged(judged.drop("shared"), people.unionByName(unbooked))


def repaired_passengers(judged: Judged) -> DataFrame:
    """The passenger rows of kept bookings under their new number, each once."""
    columns = [c for c in judged.passengers.columns if c not in ("kept_as", "shared")]
    moved = judged.passengers.where(F.col("kept_as").isNotNull()).withColumn("booking_number", F.col("kept_as"))
    return moved.where(~F.col("shared")).select(*columns).unionByName(moved.where("shared").select(*columns).distinct())


def repair_report(judged: Judged, repaired: DataFrame) -> DataFrame:
    """Per stored booking: status, kept_as, and the ``passengers`` that the
    repaired table has under its number."""
    counts = repaired.groupBy("booking_number").agg(F.count(F.lit(1)).alias("passengers"))
    return judged.bookings.join(counts, "booking_number", "left").select(
        "booking_number", "status", "kept_as", F.coalesce("passengers", F.lit(0)).cast("bigint").alias("passengers"))
