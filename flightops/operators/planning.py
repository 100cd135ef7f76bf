"""Operational planning checks: booking forecasts for future flights, crew
members on overlapping flights, and flights that would land before they take
off."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightops.functions import iso_weekday, ntz_literal
from flightops.operators.integrity import broadcast_if_small
from flightops.operators.ordering import greatest_before
from flightops.operators.rostering import timed_flights


def forecast_bookings_per_flight(bookings: DataFrame, flights: DataFrame, schedule_weekdays: DataFrame,
                                 as_of: str | datetime) -> DataFrame:
    """Forecast bookings of each flight dated on or after ``as_of``.

    History is the stored flights dated before ``as_of`` with the bookings
    they drew (0 for none). The forecast is the mean over past flights of
    the same number and weekday; without such history, of the same number;
    without that, of all past flights. ``basis`` tells which was used,
    ``booked`` counts bookings already stored, and ``scheduled`` tells
    whether the weekday is a scheduled one.
    """
    cutoff = F.to_date(ntz_literal(as_of))
    per_flight = flights.where(F.col("flight_date").isNotNull()).select(
        "flight_code", "flight_number", "flight_date", iso_weekday("flight_date").alias("weekday")
    ).join(
        bookings.groupBy("flight_code").agg(F.count(F.lit(1)).alias("booked")), "flight_code", "left"
    ).withColumn("booked", F.coalesce(F.col("booked"), F.lit(0)).cast("bigint"))
    past = per_flight.where(F.col("flight_date") < cutoff)
    by_day = past.groupBy("flight_number", "weekday").agg(F.avg("booked").alias("_by_day"))
    by_number = past.groupBy("flight_number").agg(F.avg("booked").alias("_by_number"))
    overall = past.agg(F.avg("booked").alias("_overall"))
    listed = broadcast_if_small(
        schedule_weekdays.where(F.col("weekday").isNotNull()).select("flight_number", "weekday").distinct()
        .withColumn("scheduled", F.lit(True)),
        source=schedule_weekdays,
    )
    future = (
        per_flight.where(F.col("flight_date") >= cutoff)
        .join(by_day, ["flight_number", "weekday"], "left")
        .join(by_number, "flight_number", "left")
        .crossJoin(F.broadcast(overall))
        .join(listed, ["flight_number", "weekday"], "left")
    )
    return future.select(
        "flight_code", "flight_number", "flight_date", "weekday",
        F.coalesce(F.col("scheduled"), F.lit(False)).alias("scheduled"),
        "booked",
        F.coalesce("_by_day", "_by_number", "_overall").alias("forecast"),
        F.when(F.col("_by_day").isNotNull(), "number_weekday")
        .when(F.col("_by_number").isNotNull(), "number")
        .when(F.col("_overall").isNotNull(), "all_flights").alias("basis"),
    )


def crew_overlaps(accepted: DataFrame, flights: DataFrame, departures: DataFrame) -> DataFrame:
    """Crew assignments to a flight that departs before an earlier flight of the
    same employee has arrived, with the one of those that arrives last.

    Flights without times, and those that arrive before they depart, overlap
    nothing; a flight may depart the minute another arrives. Each employee's flights
    are gone through in order of departure with the latest arrival so far, so a
    busy employee costs no pairs of flights.
    """
    served = accepted.select("flight_code", "employee_id").distinct().join(timed_flights(flights, departures), "flight_code")
    latest = greatest_before(served, "_other", ["employee_id"], ["departs_at", "flight_code"], F.struct("arrives_at", "flight_code"))
    return latest.where(F.col("_other.arrives_at") > F.col("departs_at")).select(
        "employee_id", "flight_code", "departs_at", "arrives_at", F.col("_other.flight_code").alias("other_flight_code"),
        F.col("_other.arrives_at").alias("other_arrives_at"))


def arrival_before_departure(candidates: DataFrame, candidate_departures: DataFrame, flights: DataFrame,
                             departures: DataFrame) -> DataFrame:
    """Submitted and stored flights with their planned times and a
    ``reject_reason``: ``arrives_before_departure``, ``unknown_time`` when either
    time is missing, NULL otherwise. A flight may arrive the minute it departs."""

    def timed(rows: DataFrame, times: DataFrame, source: str, key: str) -> DataFrame:
        return rows.join(times, key, "left").select(
            F.lit(source).alias("source"), F.col(key).alias("id"), "flight_number", "flight_date", "departs_at", "arrives_at")

    both = timed(candidates, candidate_departures, "candidate", "row_id").unionByName(timed(flights, departures, "stored", "flight_code"))
    late = F.when(F.col("departs_at").isNull() | F.col("arrives_at").isNull(), "unknown_time").when(
        F.col("arrives_at") < F.col("departs_at"), "arrives_before_departure")
    return both.withColumn("reject_reason", late)
