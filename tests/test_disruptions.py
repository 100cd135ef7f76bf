"""Fleets, parties and grounded flights, checked by what must hold of their
results. Made-up flights and people, and the test tables."""

import datetime as dt
import random
from collections import Counter, defaultdict

import pytest

from flightops.operators import fleet, parties, rebooking
from flightops.sources import SCHEMAS, TableStore

START = dt.datetime(2016, 3, 1)
ROUTES = {"FA1": ("KEF", "AEY"), "FA2": ("AEY", "KEF"), "FA3": ("KEF", "EGS"), "FA4": ("EGS", "AEY")}


def table(spark, root, name):
    return [tuple(r) for r in TableStore(spark, root, "").read(name).collect()]


def routes_of(spark, root):
    """Flight numbers whose schedule rows all give one complete route."""
    found = defaultdict(set)
    for number, start, end in table(spark, root, "flight_schedules"):
        found[number].add((start and start.upper(), end and end.upper()))
    return {n: next(iter(rs)) for n, rs in found.items() if len(rs) == 1 and None not in next(iter(rs))}


def frames(spark, **rows):
    return [spark.createDataFrame(r, SCHEMAS[name]) for name, r in rows.items()]


def check_fleet(rows, legs):
    """``legs``: flight to (origin, destination, departs, arrives)."""
    assert Counter(r["flight_code"] for r in rows) == Counter(list(legs))
    planes = defaultdict(dict)
    for r in rows:
        planes[r["plane"]][r["leg_no"]] = legs[r["flight_code"]]
    assert sorted(planes) == list(range(1, len(planes) + 1))
    for flown in planes.values():
        assert sorted(flown) == list(range(1, len(flown) + 1))
        for n in range(1, len(flown)):
            assert flown[n][1] == flown[n + 1][0] and flown[n][3] <= flown[n + 1][2]
    moves = defaultdict(list)
    for start, end, departs, arrives in legs.values():
        moves[start].append((departs, 1))
        moves[end].append((arrives, -1))
    least = 0
    for at in moves.values():
        short = most = 0
        for _, change in sorted(at):  # landings of an instant first
            short += change
            most = max(most, short)
        least += most
    assert len(planes) == least


@pytest.mark.parametrize("seed, days", [(1, 2), (2, 20)])
def test_smallest_fleet_of_made_up_flights(spark, seed, days):
    rng = random.Random(seed)
    flights = {c: (rng.choice([*ROUTES, "FA9"]), START + dt.timedelta(minutes=rng.randrange(0, days * 1440, 60))) for c in range(160)}
    times = {c: (at, at + dt.timedelta(minutes=rng.choice([60, 60, 120, 0]))) for c, (_, at) in flights.items()}
    tables = frames(spark, flights=[(c, None, n, None, None) for c, (n, _) in flights.items()],
                    flight_departures=[(c, *t) for c, t in times.items()] + [(900, START, START + dt.timedelta(hours=1))],
                    flight_schedules=[(n, *r) for n, r in ROUTES.items()])
    legs = {c: (*ROUTES[n], *times[c]) for c, (n, _) in flights.items() if n in ROUTES and times[c][0] < times[c][1]}
    check_fleet(fleet.smallest_fleet(*tables).collect(), legs)
    assert fleet.smallest_fleet(tables[0].limit(0), *tables[1:]).count() == 0


def longest_run(free, row):
    longest = length = 0
    last = None
    for seat in sorted(free):
        length = length + 1 if last is not None and seat == last + 1 and row[seat] is not None and row[seat] == row[last] else 1
        longest, last = max(longest, length), seat
    return longest


def check_parties(rows, people, flight_of, aircraft, seats):
    """``people``: distinct passenger rows; ``seats``: rows of the seat map."""
    row = {s[0]: s[2] for s in seats}
    own = defaultdict(set)
    for s in seats:
        own[s[1]].add(s[0])
    assert Counter(tuple(r)[:5] for r in ((r["person_name"], r["person_id"], r["seat_id"], r["price_id"], r["booking_number"]) for r in rows)) == Counter(
        p for p in people if flight_of.get(p[4]) in aircraft)
    on = defaultdict(lambda: defaultdict(list))
    for r in rows:
        assert r["flight_code"] == flight_of[r["booking_number"]]
        on[r["flight_code"]][r["booking_number"]].append(r)
    for code, booked in on.items():
        all_seats = own.get(aircraft[code], set())
        given = {b: [r["new_seat_id"] for r in party if r["new_seat_id"] is not None] for b, party in booked.items()}
        flat = [s for g in given.values() for s in g]
        assert len(flat) == len(set(flat)) == min(len(all_seats), sum(map(len, booked.values()))) and set(flat) <= all_seats
        for b, party in booked.items():
            together = len(given[b]) == len(party) and longest_run(given[b], row) == len(party)
            assert {r["together"] for r in party} == {together}
            if not together:
                larger = {s for other, g in given.items() if other != b and len(booked[other]) >= len(party) for s in g}
                assert longest_run(all_seats - larger, row) < len(party)


def test_parties_on_made_up_flights(spark):
    rng = random.Random(3)
    seats = [(s, "TF-A" if s < 30 else "TF-B", None if s in (7, 8) else s // 6, "w") for s in range(42) if s not in (14, 20)]
    flights = [(1, None, "FA1", "TF-A", None), (2, None, "FA1", "TF-B", None), (3, None, "FA1", None, None), (4, None, "FA1", "TF-Z", None)]
    bookings = [(n, rng.choice([1, 1, 2, 3, 4, 77, None]), None, None, None) for n in range(40)]
    people = [(f"P{k}" if k % 9 else None, None, rng.choice([None, 5]), None, rng.choice([None, 999, *range(40)])) for k in range(130)]
    tables = frames(spark, passengers=people + people[:30], bookings=bookings, flights=flights, aircraft_seats=seats)
    rows = parties.seat_whole_parties(*tables).collect()
    check_parties(rows, set(people), {b[0]: b[1] for b in bookings}, {f[0]: f[3] for f in flights}, seats)
    assert {r["together"] for r in rows} == {True, False}
    assert parties.seat_whole_parties(tables[0].limit(0), *tables[1:]).count() == 0


def check_moves(rows, bookings, people, flights, departs, routes, seats):
    own = defaultdict(set)
    for s in seats:
        own[s[1]].add(s[0])
    aircraft, number, flight_of = {f[0]: f[3] for f in flights}, {f[0]: f[2] for f in flights}, {b[0]: b[1] for b in bookings}
    grounded = {c for c in aircraft if not own.get(aircraft[c])}
    party = Counter(p[4] for p in people)
    assert Counter((r["booking_number"], r["flight_code"], r["party"]) for r in rows) == Counter((b, c, party[b]) for b, c in flight_of.items() if c in grounded)
    held = defaultdict(set)
    for p in people:
        held[flight_of.get(p[4])].add(p[2])
    free = {c: len(own[aircraft[c]] - held[c]) for c in aircraft if c not in grounded}
    left = Counter(free)
    for r in rows:
        if r["new_code"] is not None:
            left[r["new_code"]] -= r["party"]
    assert all(left[c] >= 0 for c in free)
    by_route = defaultdict(list)
    for c in free:
        if number[c] in routes and departs.get(c):
            by_route[routes[number[c]]].append(c)
    for r in rows:
        code = r["flight_code"]
        suits = [c for c in by_route[routes.get(number[code])] if departs.get(code) and departs[c] >= departs[code]]
        assert r["new_code"] is None or r["new_code"] in suits
        assert all(left[c] < r["party"] for c in suits if r["new_code"] is None or departs[c] < departs[r["new_code"]])


def test_moving_made_up_bookings(spark):
    rng = random.Random(8)
    seats = [(s, "TF-A" if s < 9 else "TF-B", 1, "w") for s in range(14)]
    flights = [(c, None, rng.choice(["FA1", "FA1", "FA2", "FA9", None]), rng.choice(["TF-A", "TF-B", None, "TF-Z"]), None) for c in range(60)]
    departs = {c: None if c % 13 == 0 else START + dt.timedelta(hours=rng.randrange(30)) for c in range(58)}
    bookings = [(n, rng.choice([*range(60), 77, None]), None, None, None) for n in range(150)]
    people = [(f"P{k}", None, rng.choice([None, *range(16)]), None, rng.randrange(140)) for k in range(300)]
    tables = frames(spark, bookings=bookings, passengers=people + people[:9], flights=flights, flight_departures=[(c, t, None) for c, t in departs.items()],
                    flight_schedules=[(n, *r) for n, r in ROUTES.items()], aircraft_seats=seats)
    rows = rebooking.rebook_grounded_flights(*tables).collect()
    check_moves(rows, bookings, people, flights, departs, ROUTES, seats)
    assert len({r["new_code"] for r in rows}) > 5 and any(r["new_code"] is None for r in rows)
    assert rebooking.rebook_grounded_flights(tables[0].limit(0), *tables[1:]).count() == 0


def test_many_full_flights_take_one_round(spark, monkeypatch):
    seats = [(s, "TF-A", 1, "w") for s in range(3)]
    flights = [(0, None, "FA1", None, None)] + [(c, None, "FA1", "TF-A", None) for c in range(1, 41)]
    departs = {c: START + dt.timedelta(hours=c) for c in range(41)}
    bookings = [(n, 0, None, None, None) for n in range(30)]
    people = [(f"P{n}-{k}", None, None, None, n) for n in range(29) for k in range(2 + n % 2)]
    tables = frames(spark, bookings=bookings, passengers=people, flights=flights, flight_departures=[(c, t, None) for c, t in departs.items()],
                    flight_schedules=[(n, *r) for n, r in ROUTES.items()], aircraft_seats=seats)
    asked = []
    lookup = rebooking.next_flights_with_room
    monkeypatch.setattr(rebooking, "next_flights_with_room", lambda *tables: asked.append(1) or lookup(*tables))
    for at_once, rounds in ((1000, 2), (10, 4)):
        asked.clear()
        rows = rebooking.rebook_grounded_flights(*tables, at_once=at_once).collect()
        check_moves(rows, bookings, people, flights, departs, ROUTES, seats)
        assert all(r["new_code"] is not None for r in rows) and len(asked) <= rounds
