"""Passenger rows are the largest table: how often queries move and sort them."""

import re
from datetime import datetime

import pytest

from flightops.operators import audits, network, parties, rebooking, repair, reports, seating
from flightops.operators.integrity import in_even_parts
from flightops.sources import SCHEMAS


@pytest.fixture()
def tables(spark):
    """Made-up rows, joined by shuffle as large tables are."""
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    rows = {
        "passengers": [("Ann", "A1", 1, 1, 1), ("Ann", "A1", 1, 1, 1), ("Bo", "B1", 1, 1, 2), ("Bob", "B1", 2, 1, None), ("Bo", "B1", 3, 1, 9)],
        "bookings": [(1, 7, None, None, None), (2, 7, None, None, None)],
        "flights": [(7, None, "FA1", "TF-A", None)],
        "aircraft_seats": [(s, "TF-A", 1, "w") for s in (1, 2, 3, 4)],
    }
    yield {name: spark.createDataFrame(r, SCHEMAS[name]) for name, r in rows.items()}
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def shuffles(df):
    """Per read of the passengers with their names, the shuffles its rows go through."""
    found, above = [], []
    for line in filter(None, plan_of(df).splitlines()):
        depth = re.search("[A-Za-z]", line).start()
        above = [a for a in above if a[0] < depth] + [(depth, "Exchange" in line)]
        if "Scan" in line and "person_name" in line:
            found.append(sum(exchange for _, exchange in above))
    return found


def test_party_sizes_shuffle_once(tables):
    sizes = rebooking.party_sizes(tables["passengers"])
    assert shuffles(sizes) == [1]
    assert sorted(map(tuple, sizes.collect())) == [(1, 1), (2, 1), (9, 1)]


def test_passenger_list_shuffles_once(tables):
    listed = reports.passenger_list_per_flight(*(tables[n] for n in ("flights", "bookings", "passengers", "aircraft_seats")))
    assert shuffles(listed) == [1]
    assert listed.count() == 3


def test_reseating_shuffles_people_once_before_they_are_judged(tables, monkeypatch):
    steps, write = {}, rebooking.written
    monkeypatch.setattr(rebooking, "written", lambda rows, name: steps.setdefault(name, shuffles(rows)) and None or write(rows, name))
    rows = rebooking.reseat_passengers(*(tables[n] for n in ("passengers", "bookings", "flights", "aircraft_seats"))).collect()
    assert steps["seated-people"] == [1]
    assert sorted((r["booking_number"], r["outcome"]) for r in rows) == [(1, "kept"), (2, "moved")]


def test_seating_parties_shuffles_people_once(tables):
    seated = parties.seat_whole_parties(*(tables[n] for n in ("passengers", "bookings", "flights", "aircraft_seats")))
    assert shuffles(seated) == [1]
    assert sorted(r["new_seat_id"] for r in seated.collect()) == [1, 2]


def test_trips_are_counted_without_copying_rows(tables):
    trips = reports.traveller_trip_counts(tables["passengers"], tables["bookings"])
    assert "Expand" not in plan_of(trips)
    assert sorted(map(tuple, trips.collect())) == [("A1", 2, 1, 1, 1), ("B1", 3, 2, 1, 2)]


def test_vacant_seats_are_paired_without_a_sort(tables):
    vacant = seating.vacant_seat_lists(tables["flights"], tables["aircraft_seats"], seating.occupied_seats(tables["passengers"], tables["bookings"]))
    pairs = seating.adjacent_seat_pairs(vacant, pairing="disjoint")
    assert "Window" not in plan_of(pairs)
    assert [(r["first_seat"], r["second_seat"]) for r in pairs.collect()] == [(2, 3)]


def test_parts_grow_in_number_with_the_rows(spark):
    rows = spark.range(1000).selectExpr("id % 500 AS k")
    parts = in_even_parts(rows, rows, "k", rows_per_part=50)
    assert parts.rdd.getNumPartitions() == 20
    found = parts.selectExpr("k", "spark_partition_id() AS part").groupBy("k").agg({"part": "min", "*": "count"}).collect()
    assert len(found) == 500 and {r["count(1)"] for r in found} == {2}


def test_holders_of_seats_are_compared_in_even_parts(tables):
    held = audits.double_booked_seats(tables["passengers"], tables["bookings"])
    assert "REPARTITION_BY_NUM" in plan_of(held)
    assert sorted(map(tuple, held.collect())) == [(7, 1, 2)]


def test_people_of_a_large_party_are_not_gathered(tables, spark):
    # made-up people: A1 to A4 are linked by bookings, B1 and B2 share one, C1 is alone
    booked = [("A4", 1), ("A3", 1), ("A3", 2), ("A2", 2), ("A2", 3), ("A1", 3), ("B2", 4), ("B1", 4), ("C1", None)]
    passengers = spark.createDataFrame([("Ann", person, 1, 1, booking) for person, booking in booked], SCHEMAS["passengers"])
    found = network.travel_party_components(passengers, large_party=3)
    assert "BroadcastHashJoin" in plan_of(found)
    assert sorted(map(tuple, found.collect())) == [("A1", "A1", 4), ("A2", "A1", 4), ("A3", "A1", 4), ("A4", "A1", 4), ("B1", "B1", 2), ("B2", "B1", 2), ("C1", "C1", 1)]


def test_repair_moves_only_passengers_of_repeated_bookings_again(tables, spark):
    # made-up bookings: 2 repeats 1, 3 stands alone, 4 has no stored flight
    at = datetime(2018, 1, 1)
    bookings = spark.createDataFrame([(1, 7, at, "VISA", "Ann"), (2, 7, at, "visa", "ANN"), (3, 7, None, "VISA", "Bo"), (4, 8, at, "VISA", "Cy")], SCHEMAS["bookings"])
    people = [("Ann", 1), ("Ann", 2), ("Di", 2), ("Bo", 3), ("Bo", 3), ("Cy", 4), ("Cy", 4), ("Ed", None), ("Flo", 9)]
    passengers = spark.createDataFrame([(name, name, 1, 1, booking) for name, booking in people], SCHEMAS["passengers"])
    judged = repair.judge_reservations(bookings, passengers, tables["flights"])
    repaired = repair.repaired_passengers(judged)
    assert 0 in shuffles(repaired)
    assert sorted((r["person_name"], r["booking_number"]) for r in repaired.collect()) == [("Ann", 1), ("Bo", 3), ("Di", 1)]
    assert sorted(r["person_name"] for r in judged.passengers.where("kept_as IS NULL").collect()) == ["Cy", "Cy", "Ed", "Flo"]
    assert sorted(map(tuple, repair.repair_report(judged, repaired).collect())) == [
        (1, "kept", 1, 2), (2, "merged", 1, 0), (3, "kept", 3, 1), (4, "quarantined", None, 0)]
