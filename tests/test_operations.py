"""Rosters, seat conflicts, repairs and batches, checked by what must hold of
their results. Made-up flights and people, and the test tables."""

import datetime as dt
import random
from collections import Counter, defaultdict

import pytest

from flightops.operators import ordering, rebooking, rostering
from flightops.sources import SCHEMAS

START = dt.datetime(2016, 3, 1)


@pytest.mark.parametrize("after", [True, False])
def test_looking_along_an_order_equals_brute_force(spark, after):
    rng = random.Random(after)
    rows = [(rng.choice([1, 1, 1, 2, 3]), at, rng.choice([None, None, rng.randrange(99)])) for at in range(400)]
    df = spark.createDataFrame(rows, "k int, at int, v int").repartition(5)
    found = (ordering.least_after if after else ordering.greatest_before)(df, "out", ["k"], ["at"], df["v"]).collect()
    beyond = lambda k, at: [v for k2, at2, v in rows if k2 == k and v is not None and (at2 > at if after else at2 < at)]
    expected = {at: (min if after else max)(beyond(k, at), default=None) for k, at, _ in rows}
    assert len(found) == len(rows) and {r["at"]: r["out"] for r in found} == expected


@pytest.mark.parametrize("look", [ordering.least_after, ordering.greatest_before])
def test_no_row_reads_all_rows_after_it(spark, look):
    rows = spark.range(9).selectExpr("id % 2 AS k", "id AS at", "id AS v")
    plan = look(rows, "out", ["k"], ["at"], rows["v"])._jdf.queryExecution().toString().lower()
    assert "unboundedpreceding" in plan and "unboundedfollowing" not in plan


def check_roster(rows, times, staff, crew):
    """``times``: flight to (departs, arrives); ``staff``: employee to position."""
    assert Counter((r["flight_code"], r["place"]) for r in rows) == Counter((f, p + 1) for f in times for p in range(sum(crew.values())))
    names = [name for name, n in crew.items() for _ in range(n)]
    assert all(r["position"] == names[r["place"] - 1] for r in rows)
    serves = defaultdict(set)
    for r in rows:
        if r["employee_id"] is not None:
            assert (staff[r["employee_id"]] or "").strip().lower() == r["position"].lower()
            assert r["flight_code"] not in serves[r["employee_id"]]
            serves[r["employee_id"]].add(r["flight_code"])
    overlap = lambda a, b: times[a][0] < times[b][1] and times[b][0] < times[a][1]
    for codes in serves.values():
        order = sorted(codes, key=times.get)
        assert not any(overlap(a, b) for a, b in zip(order, order[1:]))
    for r in rows:
        if r["employee_id"] is None:
            able = [e for e, p in staff.items() if (p or "").strip().lower() == r["position"].lower()]
            assert all(any(overlap(r["flight_code"], f) for f in serves[e]) for e in able)
    return sum(r["employee_id"] is None for r in rows)


@pytest.mark.parametrize("seed, captains, open_places", [(1, 3, True), (2, 6, True), (3, 60, False), (4, 0, True)])
def test_rosters_keep_their_laws(spark, monkeypatch, seed, captains, open_places):
    monkeypatch.setattr(rostering, "SLICE_FLIGHTS", 10)  # many slices
    rng = random.Random(seed)
    times = {}
    for code in range(150):
        departs = START + dt.timedelta(minutes=rng.randrange(0, 6 * 1440, 30))
        times[code] = (departs, departs + dt.timedelta(minutes=rng.randrange(30, 700, 30)))
    bad = [(900, START, START), (901, START, None), (902, None, START), (903, START, START - dt.timedelta(hours=1))]
    flights = spark.createDataFrame([(c, None, None, None, None) for c in [*times, 900, 901, 902, 903, 904]], SCHEMAS["flights"])
    departures = spark.createDataFrame([(c, *t) for c, t in times.items()] + bad + [(999, START, START + dt.timedelta(hours=1))], SCHEMAS["flight_departures"])
    staff = {e: " captain" if e < captains else "Cabin Crew" if e < captains + 40 else None for e in range(captains + 45)}
    employees = spark.createDataFrame([(e, "A", "B", 1, p) for e, p in staff.items()], SCHEMAS["employees"])
    crew = {"Captain": 1, "Cabin Crew": 2}
    rows = rostering.roster_crews(flights, departures, employees, crew).collect()
    assert (check_roster(rows, times, staff, crew) > 0) == open_places
    nobody = rostering.roster_crews(flights.limit(0), departures, employees, crew)
    assert nobody.count() == 0


def check_seats(rows, people, flight_of, aircraft, seats):
    """``people``: distinct passenger rows; ``seats``: aircraft to its seat ids."""
    columns = ["person_name", "person_id", "seat_id", "price_id", "booking_number"]
    assert Counter(tuple(r[c] for c in columns) for r in rows) == Counter(p for p in people if flight_of.get(p[4]) in aircraft)
    by_flight = defaultdict(list)
    for r in rows:
        assert r["flight_code"] == flight_of[r["booking_number"]]
        by_flight[r["flight_code"]].append(r)
    for code, held in by_flight.items():
        own = seats.get(aircraft[code], set())
        given = [r["new_seat_id"] for r in held if r["new_seat_id"] is not None]
        assert len(set(given)) == len(given) and set(given) <= own
        assert len(given) == min(len(held), len(own))  # so nobody goes without while a seat is free
        lowest = {}
        for r in held:
            if r["seat_id"] in own:
                lowest[r["seat_id"]] = min(r["booking_number"], lowest.get(r["seat_id"], r["booking_number"]))
        kept = {r["seat_id"]: r["booking_number"] for r in held if r["outcome"] == "kept"}
        assert kept == lowest and sum(r["outcome"] == "kept" for r in held) == len(kept)
        assert all((r["outcome"] == "unseated") == (r["new_seat_id"] is None) and (r["outcome"] == "kept") == (r["new_seat_id"] == r["seat_id"] is not None) for r in held)


def test_reseating_made_up_flights(spark):
    rng = random.Random(6)
    seats = [(s, "TF-A" if s < 12 else "TF-B", 1, "w") for s in range(20)]
    flights = [(1, None, "FA1", "TF-A", None), (2, None, "FA1", "TF-B", None), (3, None, "FA1", None, None), (4, None, "FA1", "TF-Z", None)]
    bookings = [(n, rng.choice([1, 1, 2, 3, 4, 77, None]), None, None, None) for n in range(40)]
    people = [(rng.choice(["Ari", "Bo", None]), rng.choice(["P1", None]), rng.choice([None, *range(22)]), None, rng.choice([None, 999, *range(40)])) for _ in range(130)]
    tables = [spark.createDataFrame(rows, SCHEMAS[name]) for name, rows in (
        ("passengers", people + people[:30]), ("bookings", bookings), ("flights", flights), ("aircraft_seats", seats))]
    rows = rebooking.reseat_passengers(*tables).collect()
    check_seats(rows, set(people), {b[0]: b[1] for b in bookings}, {f[0]: f[3] for f in flights}, {"TF-A": set(range(12)), "TF-B": set(range(12, 20))})
    assert {r["outcome"] for r in rows} == {"kept", "moved", "unseated"}
    assert rebooking.reseat_passengers(tables[0].limit(0), *tables[1:]).count() == 0
