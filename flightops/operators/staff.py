"""Staff and crew loading, and reports on crews and payroll.

A crew row is accepted when both references are present and stored and no
lower row_id of the batch has the same (flight, employee) pair. The pair
check groups by the pair with map-side combining, so a pair repeated many
times never gathers in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightops.functions import EMPLOYEE_NAME_MAX, POSITION_MAX, fold_trim
from flightops.operators.integrity import (
    assign_ids,
    check_columns,
    check_foreign_key,
    check_unique,
    growing,
)

EMPLOYEE_REQUIRED = ["first_name", "last_name", "salary"]
EMPLOYEE_LIMITS = {"first_name": EMPLOYEE_NAME_MAX, "last_name": EMPLOYEE_NAME_MAX, "position": POSITION_MAX}
CREW_PAIR = ["flight_code", "employee_id"]

# Positions counted separately in crew compositions, as compared without case
# and surrounding spaces.
CAPTAIN = "captain"
FIRST_OFFICER = "first officer"
CABIN_CREW = "cabin crew"


def check_employee_columns(new: DataFrame) -> DataFrame:
    """Add ``reject_reason``: ``null_value`` or ``too_long`` (in characters)."""
    return new.withColumn("reject_reason", check_columns(EMPLOYEE_REQUIRED, EMPLOYEE_LIMITS))


def employee_verdicts(new: DataFrame, first_id: int) -> DataFrame:
    """Checked staff rows; accepted ones get ids from ``first_id`` on in
    row_id order, rejected ones NULL."""
    checked = check_employee_columns(new)
    accepted = checked.where(F.col("reject_reason").isNull()).select("row_id")
    ids = assign_ids(accepted, "employee_id", ["row_id"], first_id)
    return checked.join(growing(ids), "row_id", "left").withColumn(
        "status", F.when(F.col("reject_reason").isNull(), "accepted").otherwise("rejected")
    )


def crew_checks(requests: DataFrame, flights: DataFrame, employees: DataFrame,
                stored_crews: DataFrame | None = None) -> DataFrame:
    """Add ``reject_reason`` to crew rows: ``null_value``, ``unknown_flight``,
    ``unknown_employee``, then ``duplicate_key`` for a pair seen at a lower
    row_id or already in ``stored_crews``; and ``first_row_id``, the lowest
    row_id of the pair."""
    found = check_foreign_key(requests, growing(flights), ["flight_code"], "_flight_found")
    found = check_foreign_key(found, employees, ["employee_id"], "_employee_found")
    found = check_unique(found, CREW_PAIR, "row_id", "first_row_id", stored_crews)
    reason = (
        F.when(F.col("flight_code").isNull() | F.col("employee_id").isNull(), "null_value")
        .when(~F.col("_flight_found"), "unknown_flight")
        .when(~F.col("_employee_found"), "unknown_employee")
        .when(F.col("duplicate_key"), "duplicate_key")
    )
    return found.withColumn("reject_reason", reason).drop("_flight_found", "_employee_found", "duplicate_key")


def crew_verdicts(requests: DataFrame, flights: DataFrame, employees: DataFrame, first_id: int = 1,
                  stored_crews: DataFrame | None = None) -> DataFrame:
    """Crew rows with verdicts; accepted ones numbered from ``first_id``."""
    checked = crew_checks(requests, flights, employees, stored_crews)
    accepted = checked.where(F.col("reject_reason").isNull()).select("row_id")
    ids = assign_ids(accepted, "flight_crew_id", ["row_id"], first_id)
    return checked.join(growing(ids), "row_id", "left").withColumn(
        "status", F.when(F.col("reject_reason").isNull(), "accepted").otherwise("rejected")
    )


def accepted_crews(requests: DataFrame, flights: DataFrame, employees: DataFrame) -> DataFrame:
    """The accepted crew rows: row_id, flight_code, employee_id."""
    return crew_checks(requests, flights, employees).where(F.col("reject_reason").isNull()).select(
        "row_id", "flight_code", "employee_id"
    )


def crew_duplicate_keys(requests: DataFrame) -> DataFrame:
    """Crew rows repeating a (flight, employee) pair of a lower row_id."""
    return check_unique(requests, CREW_PAIR, "row_id", "first_row_id").where("duplicate_key").select(
        "row_id", "flight_code", "employee_id", "first_row_id"
    )


def crew_orphans(requests: DataFrame, flights: DataFrame, employees: DataFrame) -> DataFrame:
    """Crew rows naming a flight or an employee that is not stored."""
    found = check_foreign_key(requests, growing(flights), ["flight_code"], "_flight_found")
    found = check_foreign_key(found, employees, ["employee_id"], "_employee_found")
    missing_flight = F.col("flight_code").isNotNull() & ~F.col("_flight_found")
    missing_employee = F.col("employee_id").isNotNull() & ~F.col("_employee_found")
    return found.where(missing_flight | missing_employee).select(
        "row_id", missing_flight.alias("missing_flight"), missing_employee.alias("missing_employee")
    )


def crew_roster(accepted: DataFrame, flights: DataFrame, employees: DataFrame) -> DataFrame:
    """Accepted crew rows with the flight's number and date and the crew
    member's names and position."""
    return (
        accepted.join(flights.select("flight_code", "flight_number", "flight_date"), "flight_code")
        .join(employees.select("employee_id", "first_name", "last_name", "position"), "employee_id")
        .select("row_id", "flight_code", "flight_number", "flight_date", "employee_id",
                "first_name", "last_name", "position")
    )


def crew_composition_by_flight(accepted: DataFrame, employees: DataFrame) -> DataFrame:
    """Per crewed flight: captains, first officers, cabin crew, others."""
    position = fold_trim("position")
    crew = accepted.join(employees.select("employee_id", "position"), "employee_id")
    counts = crew.groupBy("flight_code").agg(
        F.count(F.when(position == CAPTAIN, 1)).alias("captains"),
        F.count(F.when(position == FIRST_OFFICER, 1)).alias("first_officers"),
        F.count(F.when(position == CABIN_CREW, 1)).alias("cabin_crew"),
        F.count(F.when(~F.coalesce(position.isin(CAPTAIN, FIRST_OFFICER, CABIN_CREW), F.lit(False)), 1)).alias(
            "others"),
    )
    return counts.withColumn(
        "crew_size", F.col("captains") + F.col("first_officers") + F.col("cabin_crew") + F.col("others")
    )


def crew_cost_per_flight(accepted: DataFrame, employees: DataFrame) -> DataFrame:
    """Per crewed flight: crew size and the sum of their salaries."""
    crew = accepted.join(employees.select("employee_id", "salary"), "employee_id")
    return crew.groupBy("flight_code").agg(
        F.count(F.lit(1)).alias("crew_size"), F.sum(F.col("salary").cast("bigint")).alias("salary_total")
    )


def employee_flight_counts(accepted: DataFrame, flights: DataFrame, employees: DataFrame) -> DataFrame:
    """Per stored employee: distinct flights of accepted crew rows and the
    first and last flight dates; 0 and NULLs for employees without flights."""
    served = accepted.join(flights.select("flight_code", "flight_date"), "flight_code").groupBy("employee_id").agg(
        F.countDistinct("flight_code").alias("flights"),
        F.min("flight_date").alias("first_date"),
        F.max("flight_date").alias("last_date"),
    )
    return employees.select("employee_id").join(served, "employee_id", "left").select(
        "employee_id", F.coalesce(F.col("flights"), F.lit(0)).cast("bigint").alias("flights"), "first_date",
        "last_date",
    )


def flights_without_crew(accepted: DataFrame, flights: DataFrame) -> DataFrame:
    """Stored flights with no accepted crew row."""
    return flights.join(accepted.select("flight_code"), "flight_code", "left_anti").select(
        "flight_code", "flight_number", "flight_date"
    )


def payroll_by_position(employees: DataFrame) -> DataFrame:
    """Per stored position (exact, NULL its own group): headcount and salary
    total, mean, least and greatest."""
    return employees.groupBy("position").agg(
        F.count(F.lit(1)).alias("headcount"),
        F.sum(F.col("salary").cast("bigint")).alias("salary_total"),
        F.avg("salary").alias("salary_avg"),
        F.min("salary").alias("salary_min"),
        F.max("salary").alias("salary_max"),
    )
