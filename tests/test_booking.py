"""Passenger lists, round-trip validation and the booking job on hand-made
requests. Names, ids and card holders are made up for the tests."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from flightops.operators import booking, reports
from flightops.sources import SCHEMAS, TableStore

T = dt.datetime(2016, 5, 1, 10, 30)


def _requests(spark, rows):
    return spark.createDataFrame(rows, SCHEMAS["booking_requests"])


def _parsed(spark, manifest):
    rows = booking.parse_manifests(_requests(spark, [(1, 1, T, 2, "Visa", "Ann", manifest)])).orderBy("record_no")
    return [(r["record_no"], r["person_name"], r["person_id"], r["seat_id"], r["price_id"], r["malformed"])
            for r in rows.collect()]


@pytest.mark.parametrize("manifest,expected", [
    ("Ann,ID1,1,10|Bo,ID2,2,10", [(1, "Ann", "ID1", 1, 10, False), (2, "Bo", "ID2", 2, 10, False)]),
    ("Ann,ID1,1,10|Bo,ID2,2,10|", [(1, "Ann", "ID1", 1, 10, False), (2, "Bo", "ID2", 2, 10, False)]),
    ("Ann,ID1,1,10||Bo,ID2,2,10", [(1, "Ann", "ID1", 1, 10, False), (3, "Bo", "ID2", 2, 10, False)]),
    ("", []),
    ("   ", []),
    (None, []),
    ("Dögg , ID3, 3 ,10", [(1, "Dögg ", " ID3", 3, 10, False)]),
    ("Ann,ID1,1", [(1, None, None, None, None, True)]),
    ("Smith, Ann,ID1,1,10", [(1, None, None, None, None, True)]),
    ("Ann,ID1,x,10", [(1, None, None, None, None, True)]),
    ("Ann,ID1,1.5,10", [(1, None, None, None, None, True)]),
    ("Ann,ID1,+1,10", [(1, None, None, None, None, True)]),
    ("Ann,ID1,99999999999999999999,10", [(1, None, None, None, None, True)]),
    ("A" * 76 + ",ID1,1,10", [(1, None, None, None, None, True)]),
    ("Á" * 75 + ",ID1,1,10", [(1, "Á" * 75, "ID1", 1, 10, False)]),
])
def test_parse_manifest(spark, manifest, expected):
    assert _parsed(spark, manifest) == expected


def test_render_then_parse_gives_the_rows_back(spark):
    rows = [("Ann", "ID1", 3, 10, 7), ("Bo", "ID2", 4, 11, 7), ("Ann", "ID1", 3, 10, 7), ("Cy", "ID9", 1, 2, 8)]
    passengers = spark.createDataFrame(rows, SCHEMAS["passengers"])
    bookings = spark.createDataFrame([(7, 1, T, "v", "h"), (8, 1, T, "v", "h"), (9, 1, T, "v", "h")],
                                     SCHEMAS["bookings"])
    rendered = reports.render_manifests(bookings, passengers)
    assert {r["booking_number"]: r["passengers"] for r in rendered.collect()} == {7: 3, 8: 1, 9: 0}
    as_requests = rendered.select(
        F.col("booking_number").alias("request_id"), F.lit(None).cast("bigint").alias("flight_code"),
        F.lit(None).cast("timestamp_ntz").alias("time_of_booking"), F.lit(None).cast("bigint").alias("return_code"),
        F.lit(None).cast("string").alias("card_issued_by"), F.lit(None).cast("string").alias("cardholders_name"),
        F.col("manifest"),
    )
    back = booking.parse_manifests(as_requests).select(
        "person_name", "person_id", "seat_id", "price_id", F.col("request_id").alias("booking_number")
    )
    assert sorted(back.collect()) == sorted(passengers.collect())


@pytest.fixture()
def store(spark, tmp_path):
    flights = [(1, dt.date(2016, 6, 1), "FA101", "TF-AAA", "5:00"), (2, dt.date(2016, 6, 9), "FA102", "TF-AAA", "5:00"),
               (3, dt.date(2016, 6, 9), "FA103", "TF-AAA", "5:00")]
    schedules = [("FA101", "KEF", "LAX"), ("FA102", "lax", "kef"), ("FA103", "LAX", "JFK")]
    spark.createDataFrame(flights, SCHEMAS["flights"]).write.parquet(str(tmp_path / "src" / "flights.parquet"))
    spark.createDataFrame(schedules, SCHEMAS["flight_schedules"]).write.parquet(
        str(tmp_path / "src" / "flight_schedules.parquet"))
    spark.createDataFrame([(500, 3, T, "visa", "zed")], SCHEMAS["bookings"]).write.parquet(
        str(tmp_path / "src" / "bookings.parquet"))
    spark.createDataFrame([], SCHEMAS["passengers"]).write.parquet(str(tmp_path / "src" / "passengers.parquet"))
    return TableStore(spark, str(tmp_path / "src"), str(tmp_path / "store"))


TWO = "Ann,ID1,1,10|Bo,ID2,2,10"


def _verdicts(df):
    return {r["request_id"]: (r["status"], r["reject_reason"], r["outbound_booking_number"],
                              r["return_booking_number"], r["passengers"]) for r in df.collect()}
