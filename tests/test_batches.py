"""Several batches on one store, tables of several files, and bad input. All rows are made up."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from flightops.functions import digits_bigint, duration_minutes
from flightops.operators.reports import booking_lead_days
from flightops.sources import SCHEMAS, TableStore, read_table
from flightops.streaming import jobs as streams

DAY = dt.date(2018, 3, 5)
NOON = dt.datetime(2018, 1, 1, 12)


def base(spark, folder, **tables):
    for name, rows in tables.items():
        spark.createDataFrame(rows, SCHEMAS[name]).write.parquet(str(folder / f"{name}.parquet"))


@pytest.fixture()
def store(spark, tmp_path):
    base(spark, tmp_path / "src", employees=[(3, "Ari", "Jónsson", 1, None)], bookings=[], passengers=[], schedule_weekdays=[],
         flights=[(7, DAY, "FA1", "TF-A", "1:00"), (8, DAY, "FA2", "TF-A", "1:00")],
         flight_schedules=[("FA1", "KEF", "OSL"), ("FA2", "OSL", "KEF")])
    return TableStore(spark, str(tmp_path / "src"), str(tmp_path / "store"))


def test_streams_read_a_folder_of_files(spark, tmp_path):
    base(spark, tmp_path, employees=[(i, "A", "B", 1, None) for i in range(3)], flights=[(7, DAY, "FA1", "TF-A", "1:00")])
    path = str(tmp_path / "crew_requests.parquet")
    for i in range(3):
        spark.createDataFrame([(i, 7, i)], SCHEMAS["crew_requests"]).coalesce(1).write.mode("append").parquet(path)
    found = streams.stream_crew_assignments(spark, str(tmp_path), files_per_trigger=1)
    assert sorted((r["row_id"], r["flight_crew_id"]) for r in found.collect()) == [(0, 1), (1, 2), (2, 3)]
    base(spark, tmp_path, bookings=[(i, 7, NOON, "visa", "Una") for i in range(5)])
    assert [tuple(r)[1:] for r in streams.stream_daily_booking_counts(spark, str(tmp_path)).collect()] == [(5, 1)]


def test_missing_tables_and_columns_are_named(spark, store, tmp_path):
    with pytest.raises(Exception, match="seat_requests"):
        store.read("seat_requests")
    spark.range(3).write.parquet(str(tmp_path / "employees.parquet"))
    with pytest.raises(ValueError, match="employees.parquet lacks the columns employee_id"):
        read_table(spark, str(tmp_path), "employees")


def test_a_final_newline_is_not_a_digit(spark):
    rows = spark.createDataFrame([("10", "2:30"), ("10\n", "2:30\n")], "n string, t string")
    assert [tuple(r) for r in rows.select(digits_bigint("n"), duration_minutes("t")).collect()] == [(10, 150), (None, None)]


def test_lead_time_ignores_the_session_time_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    bookings = spark.createDataFrame([(1, 1, dt.datetime(2017, 3, 12, 2, 30), None, None)], SCHEMAS["bookings"])
    flights = spark.createDataFrame([(1, dt.date(2017, 3, 13), "FA1", None, None)], SCHEMAS["flights"])
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        assert booking_lead_days(bookings, flights).select(F.round(F.col("lead_days") * 24, 6)).first()[0] == 21.5
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
