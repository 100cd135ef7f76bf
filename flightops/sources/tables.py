"""Declared schemas of the stored tables, and a small store for appends.

Every table is read with its declared schema, so a file with a drifting
physical type fails loudly instead of silently changing a join key.

A ``TableStore`` pairs a read-only folder of base tables with a writable
folder of appended rows. Reading a table returns the base rows plus
everything appended so far, which is how the booking, admission and crew
jobs see their own earlier writes. Appends go through
``DataFrame.write.mode("append")``; the jobs make them idempotent by
anti-joining against what is already stored, so a restarted job never
writes a row twice.
"""

from __future__ import annotations

import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_TYPES = {
    "string": StringType(), "int": IntegerType(), "bigint": LongType(), "date": DateType(),
    "timestamp_ntz": TimestampNTZType(), "boolean": BooleanType(),
}


def schema(*columns: str) -> StructType:
    """A nullable schema from ``"name type"`` pairs."""
    return StructType([StructField(c.split()[0], _TYPES[c.split()[1]], True) for c in columns])


# Declared column types of the stored and request tables.
SCHEMAS: dict[str, StructType] = {
    "flight_schedules": schema("flight_number string", "originating_airport string", "destination_airport string"),
    "schedule_weekdays": schema("flight_number string", "weekday int"),
    "aircraft_seats": schema("seat_id bigint", "aircraft_id string", "seat_row int", "seat_placement string"),
    "flights": schema("flight_code bigint", "flight_date date", "flight_number string", "aircraft_id string",
                      "flight_time string"),
    "flight_candidates": schema("row_id bigint", "flight_date date", "flight_number string", "aircraft_id string",
                                "flight_time string"),
    "flight_departures": schema("flight_code bigint", "departs_at timestamp_ntz", "arrives_at timestamp_ntz"),
    "candidate_departures": schema("row_id bigint", "departs_at timestamp_ntz", "arrives_at timestamp_ntz"),
    "bookings": schema("booking_number bigint", "flight_code bigint", "time_of_booking timestamp_ntz",
                       "card_issued_by string", "cardholders_name string"),
    "passengers": schema("person_name string", "person_id string", "seat_id bigint", "price_id bigint",
                         "booking_number bigint"),
    "booking_requests": schema("request_id bigint", "flight_code bigint", "time_of_booking timestamp_ntz",
                               "return_code bigint", "card_issued_by string", "cardholders_name string",
                               "manifest string"),
    "seat_requests": schema("request_id bigint", "flight_number string", "flight_date date", "query_mode int"),
    "employees": schema("employee_id bigint", "first_name string", "last_name string", "salary int",
                        "position string"),
    "new_employees": schema("row_id bigint", "first_name string", "last_name string", "salary int",
                            "position string"),
    "crew_requests": schema("row_id bigint", "flight_code bigint", "employee_id bigint"),
    "flight_crews": schema("flight_crew_id bigint", "flight_code bigint", "employee_id bigint"),
}


# Tables that only the jobs write; they have no base table.
BUILT_TABLES = {"flight_crews"}


def with_columns(name: str, *columns: str) -> StructType:
    """The declared schema of ``name`` followed by extra ``"name type"`` columns."""
    return StructType(SCHEMAS[name].fields + schema(*columns).fields)


def table_path(root: str, name: str) -> str:
    """Location of a base table: ``<root>/<name>.parquet``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one base table from ``root`` with its declared schema.

    A table that is missing, or lacks a declared column, raises an error that
    names it; Spark alone would read the column as NULL.
    """
    path = table_path(root, name)
    absent = set(SCHEMAS[name].fieldNames()).difference(spark.read.parquet(path).columns)
    if absent:
        raise ValueError(f"{path} lacks the columns {', '.join(sorted(absent))}")
    return spark.read.schema(SCHEMAS[name]).parquet(path)


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs keep staged results and appended tables below it, so every executor
    can reach them and they survive the loss of any one machine.
    """
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    return str(path).rstrip("/")


def written(rows: DataFrame, name: str, **options: str) -> DataFrame:
    """Write ``rows`` once below the shared folder and return them read back.

    What follows reads the copy, so a lost executor costs a read of the files
    and never a rerun of the plan behind them. The copy is Parquet: later
    steps read only the columns they need. ``options`` go to its writer.
    """
    path = f"{shared_dir(rows.sparkSession)}/flightops/{name}-{uuid.uuid4().hex}"
    rows.write.options(**options).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


class TableStore:
    """Base tables under ``source`` plus rows appended under ``store``.

    ``source`` is never written. ``store`` holds one folder per table that
    received appends, with a folder in it for each run that appended, and a
    ``_staged`` folder with the results a job fixed before its first append.
    """

    def __init__(self, spark: SparkSession, source: str, store: str):
        self.spark = spark
        self.source = source.rstrip("/")
        self.store = store.rstrip("/")

    @classmethod
    def fresh(cls, spark: SparkSession, source: str, job: str) -> TableStore:
        """A store in a new folder below the shared checkpoint folder."""
        return cls(spark, source, f"{shared_dir(spark)}/flightops/{job}-{uuid.uuid4().hex}")

    @staticmethod
    def run_id(run: str | None) -> str:
        """The name a batch is known by: ``run``, or a new one. Work repeated
        under one name is done once; each new name is a new batch."""
        return run or f"run-{uuid.uuid4().hex}"

    def appended_path(self, name: str, run: str | None = None) -> str:
        return f"{self.store}/{name}/{run}" if run else f"{self.store}/{name}"

    def appended(self, name: str, schema: StructType | None = None, run: str | None = None) -> DataFrame | None:
        """Rows appended to ``name`` so far, by all runs or by ``run``; None if
        nothing was appended.

        Tables without a declared schema are read with the schema stored in
        their files.
        """
        schema = schema or SCHEMAS.get(name)
        reader = self.spark.read.option("recursiveFileLookup", True)
        try:
            return (reader if schema is None else reader.schema(schema)).parquet(self.appended_path(name, run))
        except AnalysisException:
            return None

    def read(self, name: str) -> DataFrame:
        """The table as stored now: base rows plus appended rows."""
        if name in BUILT_TABLES:
            base = self.spark.createDataFrame([], SCHEMAS[name])
        else:
            base = read_table(self.spark, self.source, name)
        extra = self.appended(name)
        return base if extra is None else base.unionByName(extra)

    def append(self, name: str, rows: DataFrame, run: str | None = None) -> None:
        """Append rows to ``name``. Extra columns beyond the declared ones are
        kept in the files and ignored by ``read``."""
        rows.write.mode("append").parquet(self.appended_path(name, run))

    def append_missing(self, name: str, rows: DataFrame, keys: list[str], run: str | None = None) -> None:
        """Append the rows whose ``keys`` ``run`` has not stored yet.

        This makes an append safe to repeat after a stop: rows that already
        landed are skipped, the others are written once. Only what the run itself
        appended is read, so the work does not grow with the runs before it;
        without ``run`` that is the whole table. Tables without a
        declared schema (job results, stream state) use the rows' schema.
        """
        declared = SCHEMAS.get(name, StructType())
        extra_schema = StructType(
            declared.fields + [f for f in rows.schema.fields if f.name not in declared.fieldNames()]
        )
        stored = self.appended(name, extra_schema, run)
        if stored is not None:
            rows = rows.join(stored.select(*keys).where(_all_not_null(keys)).distinct(), keys, "left_anti")
        self.append(name, rows, run)

    def staged_path(self, name: str) -> str:
        return f"{self.store}/_staged/{name}"

    def _completed_attempt(self, name: str) -> str | None:
        try:
            done = self.spark.read.parquet(f"{self.staged_path(name)}/*/done")
        except AnalysisException:
            return None
        first = done.agg(F.min("attempt")).first()[0]
        return first

    def is_staged(self, name: str) -> bool:
        return self._completed_attempt(name) is not None

    def stage(self, name: str, rows: DataFrame) -> DataFrame:
        """Write ``rows`` once under ``_staged`` and return them read back.

        A staged result is fixed: once an attempt has finished, later calls
        with the same name return that copy without evaluating ``rows``
        again. Each attempt writes to its own folder and is marked finished
        by a small ``done`` table written after the data, so a stop in the
        middle of a write leaves no half result behind that could be taken
        for a whole one. Reading the copy back also cuts the lineage, so
        retries after an executor loss recompute nothing upstream.
        """
        attempt = self._completed_attempt(name)
        if attempt is None:
            attempt = f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
            rows.write.parquet(f"{self.staged_path(name)}/{attempt}/data")
            marker = self.spark.createDataFrame([(attempt,)], "attempt string")
            marker.coalesce(1).write.parquet(f"{self.staged_path(name)}/{attempt}/done")
        return self.spark.read.parquet(f"{self.staged_path(name)}/{attempt}/data")

    def staged(self, name: str) -> DataFrame:
        attempt = self._completed_attempt(name)
        if attempt is None:
            raise KeyError(f"nothing staged under {name}")
        return self.spark.read.parquet(f"{self.staged_path(name)}/{attempt}/data")


def _all_not_null(cols: list[str]):
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond
