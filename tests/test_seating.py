"""Seat search on one aircraft with two rows, seats 1-4 and 5-8, each row
placed window, aisle, aisle, window. Each flight leaves a different set of
seats vacant."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from flightops.operators import seating
from flightops.sources import SCHEMAS

DAY = dt.date(2016, 8, 16)
PLACEMENT = {1: "w", 2: "a", 3: "a", 4: "w", 5: "w", 6: "a", 7: "a", 8: "W"}
ALL = set(range(1, 9))

# flight code -> vacant seats; (lenient pair, strict pair, as-written pair)
CASES = {
    1: (ALL, (1, 2), (1, 2), (1, 2)),
    2: ({2, 3}, (2, 3), None, (2, 3)),
    3: ({2, 3, 4}, (2, 3), (3, 4), (2, 3)),
    4: ({1, 3, 4}, (3, 4), (3, 4), None),
    5: ({4, 5}, None, None, None),
    6: ({6}, None, None, None),
    7: (set(), None, None, None),
}


@pytest.fixture(scope="module")
def tables(spark):
    seats = spark.createDataFrame(
        [(s, "TF-AAA", 1 if s <= 4 else 2, PLACEMENT[s]) for s in range(1, 9)], SCHEMAS["aircraft_seats"]
    )
    flights = spark.createDataFrame(
        [(code, DAY, f"FA{code:03d}", "TF-AAA", "2:00") for code in CASES]
        + [(8, DAY, "FA008", "TF-AAA", "2:00")],
        SCHEMAS["flights"],
    )
    bookings, passengers = [], []
    for code, (vacant, *_rest) in CASES.items():
        bookings.append((code, code, dt.datetime(2016, 1, 1), "Visa", "Holder"))
        for seat in sorted(ALL - vacant):
            passengers.append((f"P{code}-{seat}", f"ID{seat}", seat, 1, code))
    # seat 1 held twice on flight 2, and seat 3 of flight 8's aircraft held on flight 1 only
    passengers.append(("Again", "ID1", 1, 1, 2))
    bookings = spark.createDataFrame(bookings, SCHEMAS["bookings"])
    passengers = spark.createDataFrame(passengers, SCHEMAS["passengers"])
    return flights, seats, passengers, bookings


def _requests(spark, mode):
    rows = [(code, f"FA{code:03d}", DAY, mode) for code in CASES] + [(99, "FA999", DAY, mode)]
    return spark.createDataFrame(rows, SCHEMAS["seat_requests"])


def _answers(df):
    return {r["request_id"]: (None if r["first_seat"] is None else (r["first_seat"], r["second_seat"]))
            for r in df.collect()}


@pytest.mark.parametrize("mode,which", [(0, 1), (1, 2), (None, 2), (7, 1), (2, 1)])
def test_first_pair_by_mode(spark, tables, mode, which):
    got = _answers(seating.first_seat_pair(_requests(spark, mode), *tables))
    expected = {code: case[which] for code, case in CASES.items()}
    expected[99] = None
    assert got == expected


@pytest.mark.parametrize("mode", [0, 1, None])
def test_as_written_pairs_ignore_mode(spark, tables, mode):
    got = _answers(seating.first_seat_pair(_requests(spark, mode), *tables, pairing="disjoint"))
    expected = {code: case[3] for code, case in CASES.items()}
    expected[99] = None
    assert got == expected


def test_unknown_flight_still_gets_one_row(spark, tables):
    out = seating.first_seat_pair(_requests(spark, 0), *tables).where("request_id = 99").collect()
    assert len(out) == 1 and out[0]["reason"] == "unknown_flight" and out[0]["first_seat_placement"] is None


def test_vacant_and_occupied_partition_the_seats(spark, tables):
    flights, seats, passengers, bookings = tables
    occupied = seating.occupied_seats(passengers, bookings)
    vacant = seating.vacant_seats(flights, seats, occupied)
    held = occupied.join(flights.select("flight_code"), "flight_code").select("flight_code", "seat_id")
    both = vacant.select("flight_code", "seat_id").unionByName(held)
    assert both.count() == both.distinct().count() == flights.count() * 8
    # a seat held twice is one occupied seat
    assert occupied.where("flight_code = 2 AND seat_id = 1").first()["holders"] == 2
    # flight 8 has nobody on board: every seat stays vacant even if held on other flights
    assert vacant.where("flight_code = 8").count() == 8


def test_pairs_and_subsets(spark, tables):
    flights, seats, passengers, bookings = tables
    vacant = seating.vacant_seats(flights, seats, seating.occupied_seats(passengers, bookings))
    sliding = seating.adjacent_seat_pairs(vacant)
    disjoint = seating.adjacent_seat_pairs(vacant, pairing="disjoint")
    strict = seating.apply_aisle_mode(sliding, F.lit(1))
    keys = ["flight_code", "first_seat"]
    assert disjoint.join(sliding, keys, "left_anti").count() == 0
    assert strict.join(sliding, keys, "left_anti").count() == 0
    # a run of k neighbours gives k - 1 pairs: flight 1 has two rows of four
    assert sliding.where("flight_code = 1").count() == 6
    # seats 4 and 5 are neighbours by id but not in the same row
    assert sliding.where("flight_code = 5").count() == 0


def test_counts_per_flight(spark, tables):
    flights, seats, passengers, bookings = tables
    counts = {r["flight_code"]: (r["vacant"], r["pairs_mode0"], r["pairs_mode1"]) for r in
              seating.seat_pair_counts_per_flight(flights, seats,
                                                  seating.occupied_seats(passengers, bookings)).collect()}
    assert counts[1] == (8, 6, 4)
    assert counts[2] == (2, 1, 0)
    assert counts[7] == (0, 0, 0)


def test_pair_budget_reaches_the_last_candidate(spark):
    # one row of ten seats; held seats 1, 3, 5 break pairs (1,2) .. (5,6),
    # so the answer (6,7) is exactly the aircraft's pair number b + 1 = 6
    seats = spark.createDataFrame([(s, "TF-ROW", 1, "a" if s in (6, 7) else "m") for s in range(1, 11)],
                                  SCHEMAS["aircraft_seats"])
    flights = spark.createDataFrame([(1, DAY, "FA001", "TF-ROW", "1:00")], SCHEMAS["flights"])
    occupied = spark.createDataFrame([(1, s) for s in (1, 3, 5)], "flight_code long, seat_id long")
    best = seating.lowest_free_pairs(flights, seats, occupied).first()
    assert (best["best_lenient"]["first_seat"], best["best_lenient"]["second_seat"]) == (6, 7)
    assert (best["best_strict"]["first_seat"], best["best_strict"]["second_seat"]) == (7, 8)


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_pair_table_search_agrees_with_vacant_seat_scan(spark, scale):
    from flightops.sources import read_table

    from .conftest import data_dir

    root = data_dir(scale)
    flights, seats, passengers, bookings = (read_table(spark, root, n) for n in
                                            ("flights", "aircraft_seats", "passengers", "bookings"))
    occupied = seating.occupied_seats(passengers, bookings)
    fast = seating.lowest_free_pairs(flights, seats, occupied)
    scan = seating.best_pairs_per_flight(seating.seat_neighbours(seating.vacant_seats(flights, seats, occupied)))
    cols = ["flight_code", "best_lenient", "best_strict"]
    got = {tuple(r) for r in fast.select(*cols).collect()}
    want = {tuple(r) for r in scan.where(F.col("best_lenient").isNotNull()).select(*cols).collect()}
    assert got == want


def _random_fleet(rng, aircraft=30, flights=150):
    """Made-up seat maps with id gaps, NULL rows, mixed-case and NULL
    placements, and flights holding random seats (some off their aircraft)."""
    seats, next_id = [], 1
    for a in range(aircraft):
        for row in range(1, rng.randint(1, 6) + 1):
            for _ in range(rng.randint(1, 5)):
                if rng.random() < 0.1:
                    next_id += 1
                seat_row = None if rng.random() < 0.05 else row
                placement = rng.choice(["a", "A", "w", "m", None])
                seats.append((next_id, f"TF-{a:03d}", seat_row, placement))
                next_id += 1
        next_id += rng.randint(0, 3)
    by_aircraft = {}
    for seat_id, aircraft_id, _, _ in seats:
        by_aircraft.setdefault(aircraft_id, []).append(seat_id)
    fleet = sorted(by_aircraft) + ["TF-NONE"]
    flight_rows, held = [], []
    for code in range(1, flights + 1):
        aircraft_id = rng.choice(fleet)
        flight_rows.append((code, DAY, f"FA{code:03d}", aircraft_id, "1:00"))
        own = by_aircraft.get(aircraft_id, [])
        share = rng.choice([0.0, 0.3, 0.7, 1.0])
        held += [(code, s) for s in own if rng.random() < share]
        held += [(code, rng.randint(1, next_id)) for _ in range(rng.randint(0, 2))]
    return seats, flight_rows, sorted(set(held))


def _python_pairs(seats, flight_rows, held):
    """Per flight, its free side-by-side pairs in seat order as
    (first, second, both_aisle), from the definition."""
    info = {s[0]: s for s in seats}
    taken = set(held)
    out = {}
    for code, _, _, aircraft_id, _ in flight_rows:
        free = {s[0] for s in seats if s[1] == aircraft_id and (code, s[0]) not in taken}
        pairs = []
        for s in sorted(free):
            if s + 1 in free and info[s][2] is not None and info[s][2] == info[s + 1][2]:
                aisle = all(isinstance(info[x][3], str) and info[x][3].lower() == "a" for x in (s, s + 1))
                pairs.append((s, s + 1, aisle))
        out[code] = (len(free), pairs)
    return out


def test_pair_table_on_random_fleets(spark):
    import random

    from flightops.operators import allocation

    rng = random.Random(7)
    seats, flight_rows, held = _random_fleet(rng)
    model = _python_pairs(seats, flight_rows, held)
    seats_df = spark.createDataFrame(seats, SCHEMAS["aircraft_seats"])
    flights = spark.createDataFrame(flight_rows, SCHEMAS["flights"])
    occupied = spark.createDataFrame(held, "flight_code long, seat_id long")

    best = {r["flight_code"]: r for r in seating.lowest_free_pairs(flights, seats_df, occupied).collect()}
    for code, (_, pairs) in model.items():
        lenient = pairs[0][:2] if pairs else None
        strict = next((p[:2] for p in pairs if not p[2]), None)
        row = best.get(code)
        got_lenient = row and row["best_lenient"] and (row["best_lenient"]["first_seat"],
                                                       row["best_lenient"]["second_seat"])
        got_strict = row and row["best_strict"] and (row["best_strict"]["first_seat"],
                                                     row["best_strict"]["second_seat"])
        assert (got_lenient or None, got_strict or None) == (lenient, strict), code

    listed = {(r["flight_code"], r["first_seat"], r["second_seat"], r["both_aisle"])
              for r in seating.free_pairs(flights, seats_df, occupied).collect()}
    assert listed == {(code, *p) for code, (_, pairs) in model.items() for p in pairs}

    counts = {r["flight_code"]: (r["vacant"], r["pairs_mode0"], r["pairs_mode1"])
              for r in seating.seat_pair_counts_per_flight(flights, seats_df, occupied).collect()}
    assert counts == {code: (vacant, len(pairs), sum(not p[2] for p in pairs))
                      for code, (vacant, pairs) in model.items()}

    # serving made-up requests one after another over all free pairs gives
    # the same seats as serving them over the bounded candidates
    for code, (_, pairs) in list(model.items())[:40]:
        ids = list(range(rng.randint(1, 8)))
        stricts = [rng.random() < 0.5 for _ in ids]
        full = allocation.allocate(ids, stricts, [p[0] for p in pairs], [p[1] for p in pairs],
                                   [p[2] for p in pairs])
        budget = 3 * len(ids) + 1
        lenient_prefix = pairs[:budget]
        strict_prefix = [p for p in pairs if not p[2]][:budget]
        cands = sorted(set(lenient_prefix) | set(strict_prefix))
        bounded = allocation.allocate(ids, stricts, [p[0] for p in cands], [p[1] for p in cands],
                                      [p[2] for p in cands])
        assert bounded == full, code
