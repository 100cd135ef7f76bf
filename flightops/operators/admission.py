"""Flight admission: checking submitted flights against their weekly
schedules and the admission cut-off, and auditing stored flights.

The schedules are fixed reference data (one row per flight number and
weekday), so they are aggregated once and broadcast behind a size check;
the candidates stream past them without a shuffle until admitted rows are
numbered.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightops.functions import duration_minutes, iso_weekday, midnight, ntz_literal
from flightops.operators.integrity import broadcast_if_small

PAST_MESSAGE = "Cannot register flight with past date "
WEEKDAY_MESSAGE = "Cannot register flight with incorrect weekday "


def scheduled_weekdays(schedule_weekdays: DataFrame) -> DataFrame:
    """Per flight number with a non-NULL weekday, its distinct weekdays in
    ascending order (Monday = 1 .. Sunday = 7)."""
    return (
        schedule_weekdays.where(F.col("weekday").isNotNull())
        .groupBy("flight_number")
        .agg(F.array_sort(F.collect_set("weekday")).alias("weekdays"))
    )


def flag_past(flight_date: Column, as_of: str | datetime) -> Column:
    """True when the date, taken as midnight, is before ``as_of``; false for
    a NULL date."""
    return F.coalesce(midnight(flight_date) < ntz_literal(as_of), F.lit(False))


def with_weekday_check(candidates: DataFrame, schedule_weekdays: DataFrame) -> DataFrame:
    """Add ``wrong_weekday``: the number has scheduled weekdays and the date's
    weekday is none of them. A NULL date, or a number without weekdays,
    passes."""
    days = broadcast_if_small(scheduled_weekdays(schedule_weekdays).withColumnRenamed("weekdays", "_days"),
                              source=schedule_weekdays)
    wrong = F.coalesce(~F.array_contains("_days", iso_weekday("flight_date")), F.lit(False))
    return candidates.join(days, "flight_number", "left").withColumn("wrong_weekday", wrong).drop("_days")


def check_flights(candidates: DataFrame, schedule_weekdays: DataFrame, as_of: str | datetime) -> DataFrame:
    """Add ``reject_reason`` (``past_date`` wins over ``wrong_weekday``),
    ``message`` ending in the date as yyyy-MM-dd, and ``status``."""
    checked = with_weekday_check(candidates, schedule_weekdays)
    reason = F.when(flag_past("flight_date", as_of), "past_date").when(F.col("wrong_weekday"), "wrong_weekday")
    day = F.date_format("flight_date", "yyyy-MM-dd")
    message = (
        F.when(F.col("reject_reason") == "past_date", F.concat(F.lit(PAST_MESSAGE), day))
        .when(F.col("reject_reason") == "wrong_weekday", F.concat(F.lit(WEEKDAY_MESSAGE), day))
    )
    return (
        checked.withColumn("reject_reason", reason)
        .withColumn("message", message)
        .withColumn("status", F.when(F.col("reject_reason").isNull(), "admitted").otherwise("rejected"))
        .drop("wrong_weekday")
    )


def first_rejection(checked: DataFrame) -> DataFrame:
    """At most one row: the message of the rejected candidate with the
    lowest row_id."""
    rejected = checked.where(F.col("reject_reason").isNotNull())
    return rejected.agg(F.min_by("message", "row_id").alias("message"), F.min("row_id").alias("row_id")).where(
        F.col("row_id").isNotNull()
    )


def raise_on_rejection(checked: DataFrame) -> DataFrame:
    """The checked rows, failing on evaluation with the first rejection's
    message if any candidate is rejected.

    The first rejection is a global aggregate, one row whatever the input
    size, so it is broadcast to the candidates.
    """
    first = checked.where(F.col("reject_reason").isNotNull()).agg(
        F.min_by("message", "row_id").alias("_first_message")
    )
    guard = F.when(F.col("_first_message").isNotNull(), F.raise_error(F.col("_first_message")))
    return checked.crossJoin(F.broadcast(first)).where(guard.isNull()).drop("_first_message")


def flights_off_schedule(flights: DataFrame, schedule_weekdays: DataFrame) -> DataFrame:
    """Stored flights dated on a weekday their number is not scheduled for."""
    checked = with_weekday_check(flights.where(F.col("flight_date").isNotNull()), schedule_weekdays)
    return checked.where("wrong_weekday").select(
        "flight_code", "flight_number", "flight_date", iso_weekday("flight_date").alias("weekday")
    )


def flight_minutes(flights: DataFrame) -> DataFrame:
    """Each stored flight's typed duration as whole minutes, with ``valid``
    false where the text does not parse."""
    minutes = duration_minutes("flight_time")
    return flights.select("flight_code", minutes.alias("minutes"), minutes.isNotNull().alias("valid"))


def duplicate_flight_instances(flights: DataFrame) -> DataFrame:
    """Stored flights sharing (flight_number, flight_date) with another."""
    keyed = flights.where(F.col("flight_number").isNotNull() & F.col("flight_date").isNotNull())
    groups = keyed.groupBy("flight_number", "flight_date").agg(
        F.count(F.lit(1)).alias("copies"), F.min("flight_code").alias("first_flight_code")
    ).where(F.col("copies") > 1)
    return keyed.join(groups, ["flight_number", "flight_date"]).select(
        "flight_code", "flight_number", "flight_date", "copies", "first_flight_code"
    )


def route_summary(schedules: DataFrame) -> DataFrame:
    """Per flight number: distinct routes after upper-casing (a NULL airport
    counting as a value), whether any airport is NULL, and the route when it
    is the only one and complete (``origin``/``destination``, else NULL)."""
    routes = schedules.select(
        "flight_number",
        F.upper("originating_airport").alias("o"),
        F.upper("destination_airport").alias("d"),
    ).distinct()
    summary = routes.groupBy("flight_number").agg(
        F.count(F.lit(1)).alias("routes"),
        F.max(F.col("o").isNull() | F.col("d").isNull()).alias("has_null"),
        F.min("o").alias("_o"),
        F.min("d").alias("_d"),
    )
    single = (F.col("routes") == 1) & ~F.col("has_null")
    return summary.select(
        "flight_number", "routes", "has_null",
        F.when(single, F.col("_o")).alias("origin"),
        F.when(single, F.col("_d")).alias("destination"),
    )


def schedule_conflicts(schedules: DataFrame) -> DataFrame:
    """Flight numbers whose schedule gives several routes or a NULL airport."""
    return route_summary(schedules).where((F.col("routes") > 1) | F.col("has_null")).select(
        "flight_number", F.col("routes").cast("bigint").alias("routes"), "has_null"
    )


def unscheduled_flights(flights: DataFrame, schedules: DataFrame) -> DataFrame:
    """Stored flights whose number is NULL or has no schedule row."""
    numbers = broadcast_if_small(schedules.select("flight_number").distinct(), source=schedules)
    return flights.join(numbers, "flight_number", "left_anti").select("flight_code", "flight_number", "flight_date")


def schedule_coverage(flights: DataFrame, schedule_weekdays: DataFrame) -> DataFrame:
    """Stored flights per (flight_number, weekday), with ``scheduled`` telling
    whether the weekday is listed; scheduled days without flights give 0."""
    flown = (
        flights.where(F.col("flight_date").isNotNull())
        .groupBy("flight_number", iso_weekday("flight_date").alias("weekday"))
        .agg(F.count(F.lit(1)).alias("flights"))
    )
    listed = (
        schedule_weekdays.where(F.col("weekday").isNotNull())
        .select("flight_number", "weekday").distinct()
        .withColumn("scheduled", F.lit(True))
    )
    return flown.join(listed, ["flight_number", "weekday"], "full").select(
        "flight_number",
        "weekday",
        F.coalesce(F.col("flights"), F.lit(0)).cast("bigint").alias("flights"),
        F.coalesce(F.col("scheduled"), F.lit(False)).alias("scheduled"),
    )
