"""Queries whose result plain SQL states poorly, checked against brute-force
Python over the same small tables, or against exact counts within the
promised error."""

import collections
import os

import duckdb
import pandas as pd
import pytest

from flightops.plans import reports
from flightops.operators import allocation, network, planning
from flightops.sources import SCHEMAS

from .conftest import data_dir

SF = "sf0.001"


@pytest.fixture(scope="module")
def root():
    path = data_dir(SF)
    if not os.path.isdir(path):
        pytest.skip(f"no tables at {path}")
    return path


def _table(root, name):
    return duckdb.sql(f"SELECT * FROM read_parquet('{root}/{name}.parquet')").df()


def test_travel_parties_match_union_find(spark, root):
    p = _table(root, "passengers")
    p = p[p.person_id.notna()]
    parent = {i: i for i in p.person_id}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for _, ids in p[p.booking_number.notna()].groupby("booking_number").person_id:
        ids = list(ids)
        for other in ids[1:]:
            a, b = find(ids[0]), find(other)
            if a != b:
                parent[max(a, b)] = min(a, b)
    members = collections.defaultdict(list)
    for i in parent:
        members[find(i)].append(i)
    expected = {i: (min(m), len(m)) for m in members.values() for i in m}
    got = {r["person_id"]: (r["component"], r["size"]) for r in reports.travel_party_components(spark, root).collect()}
    assert got == expected


def test_travel_parties_on_made_up_chain(spark):
    # a chain of bookings linking five ids, one id alone, one on no booking
    rows = [("a", "E", None, None, 1), ("b", "D", None, None, 1), ("c", "D", None, None, 2), ("d", "C", None, None, 2),
            ("e", "C", None, None, 3), ("f", "B", None, None, 3), ("g", "A2", None, None, 4),
            ("h", "Z", None, None, None), ("i", None, None, None, 3)]
    df = spark.createDataFrame(rows, SCHEMAS["passengers"])
    got = {r["person_id"]: (r["component"], r["size"]) for r in network.travel_party_components(df).collect()}
    assert got == {"B": ("B", 4), "C": ("B", 4), "D": ("B", 4), "E": ("B", 4), "A2": ("A2", 1), "Z": ("Z", 1)}


def _simulate_allocation(root):
    flights = _table(root, "flights")
    seats = _table(root, "aircraft_seats")
    p = _table(root, "passengers").merge(_table(root, "bookings")[["booking_number", "flight_code"]],
                                         on="booking_number")
    held = set(zip(p.flight_code, p.seat_id))
    requests = _table(root, "seat_requests").sort_values("request_id")
    by_key = flights.groupby(["flight_number", "flight_date"]).flight_code.apply(list).to_dict()
    aircraft = dict(zip(flights.flight_code, flights.aircraft_id))
    taken = set()
    out = {}
    for r in requests.itertuples():
        codes = by_key.get((r.flight_number, r.flight_date), []) if pd.notna(r.flight_date) else []
        if len(codes) != 1:
            out[r.request_id] = (None, None, None)
            continue
        code = codes[0]
        strict = pd.isna(r.query_mode) or r.query_mode == 1
        mine = seats[seats.aircraft_id == aircraft[code]].sort_values("seat_id")
        free = {s.seat_id: s for s in mine.itertuples()
                if (code, s.seat_id) not in held and (code, s.seat_id) not in taken}
        pick = None
        for sid in sorted(free):
            nxt = free.get(sid + 1)
            cur = free[sid]
            if nxt is None or pd.isna(cur.seat_row) or pd.isna(nxt.seat_row) or cur.seat_row != nxt.seat_row:
                continue
            aisle = [isinstance(x, str) and x.lower() == "a" for x in (cur.seat_placement, nxt.seat_placement)]
            if strict and all(aisle):
                continue
            pick = (sid, sid + 1)
            break
        if pick:
            taken.update({(code, pick[0]), (code, pick[1])})
        out[r.request_id] = (code, *(pick or (None, None)))
    return out


@pytest.mark.parametrize("scale", ["sf0.001", "odd", "sf0.01"])
def test_sequential_allocation_matches_simulation(spark, scale):
    root = data_dir(scale)
    got = {r["request_id"]: (r["flight_code"], r["first_seat"], r["second_seat"])
           for r in reports.sequential_pair_allocation(spark, root).collect()}
    assert got == _simulate_allocation(root)


def test_allocation_serves_in_order_and_never_shares_a_seat():
    requests = pd.DataFrame({"request_id": [5, 2, 9, 7], "strict": [False, True, True, False]})
    # seats 1-4 in one row placed w, a, a, w; a pair may be listed twice
    pairs = pd.DataFrame({"first_seat": [3, 1, 2, 3], "second_seat": [4, 2, 3, 4],
                          "both_aisle": [False, False, True, False]})
    got = allocation.allocate_flight(requests, pairs)
    rows = [tuple(None if pd.isna(v) else int(v) for v in row) for row in got.itertuples(index=False)]
    # request 2 is strict but 1+2 is window and aisle; 9 is strict and only the aisle pair 2+3 would be left
    assert rows == [(2, 1, 2), (5, 3, 4), (7, None, None), (9, None, None)]


def test_approx_distinct_travellers_within_five_percent(spark, root):
    exact = duckdb.sql(f"""
      WITH route AS (
        SELECT flight_number, min(upper(originating_airport)) o, min(upper(destination_airport)) d
        FROM read_parquet('{root}/flight_schedules.parquet') GROUP BY flight_number
        HAVING count(DISTINCT (upper(originating_airport), upper(destination_airport))) = 1
           AND NOT bool_or(originating_airport IS NULL OR destination_airport IS NULL))
      SELECT r.o, r.d, count(DISTINCT p.person_id) n
      FROM read_parquet('{root}/passengers.parquet') p
      JOIN read_parquet('{root}/bookings.parquet') b USING (booking_number)
      JOIN read_parquet('{root}/flights.parquet') f ON f.flight_code = b.flight_code
      JOIN route r ON r.flight_number = f.flight_number
      WHERE p.person_id IS NOT NULL GROUP BY 1, 2""").fetchall()
    exact = {(o, d): n for o, d, n in exact}
    got = {(r[0], r[1]): r[2] for r in reports.approx_distinct_travellers_per_route(spark, root).collect()}
    assert got.keys() == exact.keys()
    assert all(abs(got[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def test_approx_lead_quantiles_rank_within_one_percent(spark, root):
    leads = duckdb.sql(f"""
      SELECT f.flight_number,
             (epoch_us(CAST(f.flight_date AS TIMESTAMP)) - epoch_us(b.time_of_booking)) / 86400e6 AS lead
      FROM read_parquet('{root}/bookings.parquet') b JOIN read_parquet('{root}/flights.parquet') f USING (flight_code)
      WHERE b.time_of_booking IS NOT NULL AND f.flight_date IS NOT NULL""").df()
    groups = {k: sorted(v) for k, v in leads.groupby("flight_number", dropna=False).lead}
    for r in reports.approx_lead_time_quantiles(spark, root).collect():
        values = groups[r["flight_number"]]
        n = len(values)
        assert r["n"] == n
        for q, v in ((0.5, r["lead_p50"]), (0.9, r["lead_p90"])):
            lo = sum(x < v - 1e-9 for x in values)
            hi = sum(x <= v + 1e-9 for x in values)
            target = q * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


def test_approx_top_travellers_bounds(spark, root):
    p = _table(root, "passengers")
    counts = p[p.person_id.notna()].person_id.value_counts()
    n = counts.sum()
    got = {r["person_id"]: r["rows"] for r in reports.approx_top_travellers(spark, root).collect()}
    assert set(counts[counts >= 0.01 * n].index) <= set(got)
    assert all(counts[i] >= 0.005 * n and abs(got[i] - counts[i]) <= 0.001 * n for i in got)


@pytest.mark.parametrize("scale", [SF, "odd"])
def test_crew_overlaps_match_brute_force(spark, scale):
    root = data_dir(scale)
    times = {r.flight_code: (r.departs_at, r.arrives_at) for r in _table(root, "flight_departures").itertuples()
             if pd.notna(r.departs_at) and pd.notna(r.arrives_at) and r.arrives_at > r.departs_at}
    flights, employees = set(_table(root, "flights").flight_code), set(_table(root, "employees").employee_id)
    served = collections.defaultdict(set)
    for r in _table(root, "crew_requests").itertuples():
        if r.flight_code in flights and r.employee_id in employees and r.flight_code in times:
            served[int(r.employee_id)].add(int(r.flight_code))
    expected = set()
    for employee, codes in served.items():
        for code in codes:
            earlier = [(times[o][1], o) for o in codes if (times[o][0], o) < (times[code][0], code) and times[o][1] > times[code][0]]
            if earlier:
                expected.add((employee, code, max(earlier)[1]))
    got = [(r["employee_id"], r["flight_code"], r["other_flight_code"]) for r in reports.crew_overlap_check(spark, root).collect()]
    assert len(got) == len(expected) and set(got) == expected


def test_crew_overlaps_past_midnight(spark):
    # 1 flies past midnight into 2; 3 departs the minute 2 arrives; 4 would arrive before it departs
    day = lambda text: pd.Timestamp(text).to_pydatetime()
    times = [(1, day("2016-03-01 22:00"), day("2016-03-02 01:30")), (2, day("2016-03-02 01:00"), day("2016-03-02 04:00")),
             (3, day("2016-03-02 04:00"), day("2016-03-02 05:00")), (4, day("2016-03-02 04:30"), day("2016-03-02 01:00"))]
    flights = spark.createDataFrame([(c, None, "FA1", None, None) for c in range(1, 5)], SCHEMAS["flights"])
    crews = spark.createDataFrame([(f, 9) for f in range(1, 5)], "flight_code bigint, employee_id bigint")
    got = planning.crew_overlaps(crews, flights, spark.createDataFrame(times, SCHEMAS["flight_departures"])).collect()
    assert [(r["flight_code"], r["other_flight_code"]) for r in got] == [(2, 1)]


def test_forecast_covers_every_future_flight(spark, root):
    out = reports.forecast_bookings_per_flight(spark, root, as_of="2017-07-01 00:00:00")
    flights = _table(root, "flights")
    future = flights[flights.flight_date.notna() & (pd.to_datetime(flights.flight_date) >= "2017-07-01")]
    rows = out.collect()
    assert sorted(r["flight_code"] for r in rows) == sorted(future.flight_code)
    booked = _table(root, "bookings").groupby("flight_code").size()
    history = collections.defaultdict(list)
    for f in flights[flights.flight_date.notna() & (pd.to_datetime(flights.flight_date) < "2017-07-01")].itertuples():
        for key in ((f.flight_number, pd.Timestamp(f.flight_date).isoweekday()), f.flight_number, None):
            history[key].append(booked.get(f.flight_code, 0))
    for r in rows:
        past = next(h for key in ((r["flight_number"], r["flight_date"].isoweekday()), r["flight_number"], None) if (h := history.get(key)))
        assert r["forecast"] == pytest.approx(sum(past) / len(past))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_arrival_before_departure(spark, scale):
    root = data_dir(scale)
    expected = collections.Counter()
    for source, table, times, key in (("candidate", "flight_candidates", "candidate_departures", "row_id"), ("stored", "flights", "flight_departures", "flight_code")):
        at = {getattr(r, key): r for r in _table(root, times).itertuples()}
        for code in _table(root, table)[key]:
            r = at.get(code)
            unknown = r is None or pd.isna(r.departs_at) or pd.isna(r.arrives_at)
            expected[source, code, "unknown_time" if unknown else "arrives_before_departure" if r.arrives_at < r.departs_at else None] += 1
    got = collections.Counter((r["source"], r["id"], r["reject_reason"]) for r in reports.arrival_before_departure_check(spark, root).collect())
    assert got == expected and {reason for *_, reason in got} == {None, "unknown_time", "arrives_before_departure"}


def test_audit_fails_on_a_wrong_column_type(spark, tmp_path):
    for name in ("flights", "flight_schedules", "schedule_weekdays", "aircraft_seats", "bookings", "passengers"):
        spark.createDataFrame([], SCHEMAS[name]).write.parquet(str(tmp_path / f"{name}.parquet"))
    staff = spark.createDataFrame([(1, "A", "B", "much", None)], "employee_id bigint, first_name string, last_name string, salary string, position string")
    staff.write.parquet(str(tmp_path / "employees.parquet"))
    with pytest.raises(Exception, match="(?i)column|type"):
        reports.integrity_audit(spark, str(tmp_path))
    staff.withColumn("salary", staff["employee_id"].cast("int")).write.mode("overwrite").parquet(str(tmp_path / "employees.parquet"))
    assert reports.integrity_audit(spark, str(tmp_path)).count() > 0
