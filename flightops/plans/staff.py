"""Staff and crew jobs over a folder of stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightops.operators import staff
from flightops.operators.integrity import assign_ids, next_id
from flightops.sources import SCHEMAS, TableStore, read_table

EMPLOYEE_VERDICT_COLUMNS = ["row_id", "status", "reject_reason", "employee_id"]
CREW_VERDICT_COLUMNS = ["row_id", "status", "reject_reason", "flight_crew_id"]


def check_employee_columns(spark: SparkSession, root: str) -> DataFrame:
    return staff.check_employee_columns(read_table(spark, root, "new_employees")).select("row_id", "reject_reason")


def assign_employee_ids(spark: SparkSession, root: str) -> DataFrame:
    """Number every new staff row after the stored maximum, in row_id order."""
    new = read_table(spark, root, "new_employees").select("row_id")
    return assign_ids(new, "employee_id", ["row_id"], next_id(read_table(spark, root, "employees"), "employee_id"))


def load_employees_into(store: TableStore, rows: DataFrame | None = None, run: str | None = None) -> DataFrame:
    """Validate new staff rows, number the accepted ones after the stored
    maximum and append them to employees.

    ``run`` names the batch and makes it repeatable after a stop; without it
    every call is a new batch."""
    run = store.run_id(run)
    if rows is None:
        rows = store.read("new_employees")
    if store.is_staged(run):
        verdicts = store.staged(run)
    else:
        first = next_id(store.read("employees"), "employee_id")
        verdicts = store.stage(run, staff.employee_verdicts(rows, first))
    accepted = verdicts.where(F.col("status") == "accepted").select(*SCHEMAS["employees"].fieldNames())
    store.append_missing("employees", accepted, ["employee_id"], run)
    return verdicts.select(*EMPLOYEE_VERDICT_COLUMNS)


def load_employees(spark: SparkSession, root: str, store: TableStore | None = None,
                   run: str | None = None) -> DataFrame:
    return load_employees_into(store or TableStore.fresh(spark, root, "load_employees"), run=run)


def assign_crews_into(store: TableStore, requests: DataFrame | None = None, run: str | None = None) -> DataFrame:
    """Validate crew rows, number the accepted ones after the stored crew
    table's maximum and append them to flight_crews; repeatable after a stop.

    The stored crews take part in the pair check, so a batch can be loaded
    on top of earlier ones. ``run`` names the batch; without it every call is
    a new batch.
    """
    run = store.run_id(run)
    if requests is None:
        requests = store.read("crew_requests")
    if store.is_staged(run):
        verdicts = store.staged(run)
    else:
        crews = store.read("flight_crews")
        verdicts = store.stage(run, staff.crew_verdicts(
            requests, store.read("flights"), store.read("employees"), next_id(crews, "flight_crew_id"), crews))
    accepted = verdicts.where(F.col("status") == "accepted").select(*SCHEMAS["flight_crews"].fieldNames())
    store.append_missing("flight_crews", accepted, ["flight_crew_id"], run)
    return verdicts.select(*CREW_VERDICT_COLUMNS)


def assign_crews(spark: SparkSession, root: str, store: TableStore | None = None,
                 run: str | None = None) -> DataFrame:
    return assign_crews_into(store or TableStore.fresh(spark, root, "assign_crews"), run=run)


def _accepted(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    flights = read_table(spark, root, "flights")
    employees = read_table(spark, root, "employees")
    accepted = staff.accepted_crews(read_table(spark, root, "crew_requests"), flights, employees)
    return accepted, flights, employees


def crew_duplicate_keys(spark: SparkSession, root: str) -> DataFrame:
    return staff.crew_duplicate_keys(read_table(spark, root, "crew_requests"))


def crew_orphans(spark: SparkSession, root: str) -> DataFrame:
    return staff.crew_orphans(read_table(spark, root, "crew_requests"), read_table(spark, root, "flights"),
                              read_table(spark, root, "employees"))


def crew_roster(spark: SparkSession, root: str) -> DataFrame:
    return staff.crew_roster(*_accepted(spark, root))


def crew_composition_by_flight(spark: SparkSession, root: str) -> DataFrame:
    accepted, _, employees = _accepted(spark, root)
    return staff.crew_composition_by_flight(accepted, employees)


def crew_cost_per_flight(spark: SparkSession, root: str) -> DataFrame:
    accepted, _, employees = _accepted(spark, root)
    return staff.crew_cost_per_flight(accepted, employees)


def employee_flight_counts(spark: SparkSession, root: str) -> DataFrame:
    return staff.employee_flight_counts(*_accepted(spark, root))


def flights_without_crew(spark: SparkSession, root: str) -> DataFrame:
    accepted, flights, _ = _accepted(spark, root)
    return staff.flights_without_crew(accepted, flights)


def payroll_by_position(spark: SparkSession, root: str) -> DataFrame:
    return staff.payroll_by_position(read_table(spark, root, "employees"))
