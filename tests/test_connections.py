"""Earliest connections against a search flight by flight, on made-up networks
and on the test tables."""

import datetime as dt
import random

import pytest

from flightops.operators.connections import earliest_connections
from .test_disruptions import START, frames, table

# A hub with spokes, a ring beside it, two numbers on one route, and a round flight.
ROUTES = {
    "FA1": ("KEF", "AEY"), "FA2": ("AEY", "KEF"), "FA3": ("KEF", "EGS"), "FA4": ("EGS", "KEF"), "FA5": ("KEF", "AEY"),
    "FA6": ("EGS", "IFJ"), "FA7": ("IFJ", "AEY"), "FA8": ("AEY", "EGS"), "FA10": ("KEF", "KEF"), "FA11": ("IFJ", "VEY"),
}


def best_detour(legs, code):
    """(arrival, departure) of the best journey without flight ``code``."""
    origin, target, earliest, _ = legs[code]
    others = sorted((leg for c, leg in legs.items() if c != code and leg[2] >= earliest), key=lambda leg: leg[2])
    best = None
    for first in (leg for leg in others if leg[0] == origin):
        if best and first[2] >= best[0]:
            break
        there = {first[1]: first[3]}
        for start, end, departs, arrives in others:
            if target in there and departs >= there[target]:
                break
            if start in there and there[start] <= departs:
                there[end] = min(there.get(end, arrives), arrives)
        if target in there and (best is None or (there[target], -first[2].timestamp()) < (best[0], -best[1].timestamp())):
            best = there[target], first[2]
    return best


def check(rows, legs):
    assert sorted(r["flight_code"] for r in rows) == sorted(legs)
    for r in rows:
        best = best_detour(legs, r["flight_code"])
        assert (r["arrives_at"], r["departs_at"]) == (best or (None, None)), r
        if best is None:
            assert r["codes"] is None
            continue
        flown = [legs[c] for c in r["codes"]]
        assert r["flight_code"] not in r["codes"]
        assert (flown[0][0], flown[-1][1]) == legs[r["flight_code"]][:2]
        assert (flown[0][2], flown[-1][3]) == (r["departs_at"], r["arrives_at"])
        assert all(a[1] == b[0] and a[3] <= b[2] for a, b in zip(flown, flown[1:]))


@pytest.mark.parametrize("seed, days", [(1, 2), (2, 15)])
def test_made_up_networks(spark, seed, days):
    rng = random.Random(seed)
    flights = {c: (rng.choice([*ROUTES, "FA9"]), START + dt.timedelta(minutes=rng.randrange(0, days * 1440, 60))) for c in range(150)}
    times = {c: (at, at + dt.timedelta(minutes=rng.choice([60, 60, 120, 300, 0]))) for c, (_, at) in flights.items()}
    tables = frames(spark, flights=[(c, None, n, None, None) for c, (n, _) in flights.items()],
                    flight_departures=[(c, *t) for c, t in times.items()] + [(900, START, None)],
                    flight_schedules=[(n, *r) for n, r in ROUTES.items()])
    legs = {c: (*ROUTES[n], *times[c]) for c, (n, _) in flights.items() if n in ROUTES and times[c][0] < times[c][1]}
    rows = earliest_connections(*tables).collect()
    assert max(len(r["codes"] or []) for r in rows) > 1
    check(rows, legs)


def test_no_flights_and_no_routes(spark):
    tables = frames(spark, flights=[(1, None, "FA1", None, None)], flight_departures=[(1, START, START + dt.timedelta(hours=1))],
                    flight_schedules=[("FA1", "KEF", "AEY")])
    assert earliest_connections(tables[0].limit(0), *tables[1:]).count() == 0
    assert earliest_connections(*tables[:2], tables[2].limit(0)).count() == 0
    assert [tuple(r) for r in earliest_connections(*tables).collect()] == [(1, None, None, None)]
