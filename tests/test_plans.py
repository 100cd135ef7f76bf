"""Plan checks: the read-only jobs run as built-in expressions, never pair two
growing inputs, and gather rows into one partition only after reducing them
to a bounded size.

The static physical plan (adaptive execution off) is inspected, so every
exchange the job needs is visible.
"""

import pytest

from flightops.operators.booking import round_trip_checks, with_route_check
from flightops.operators.staff import crew_orphans
from flightops.sources import read_table

from .conftest import data_dir

# The one job whose per-flight greedy order runs in Python, on Arrow batches.
ARROW_JOBS = {"sequential_pair_allocation"}
ROW_AT_A_TIME_PYTHON = {"BatchEvalPython"}
ARROW_PYTHON = {"ArrowEvalPython", "FlatMapCoGroupsInArrow", "FlatMapCoGroupsInPandas", "FlatMapGroupsInArrow",
                "FlatMapGroupsInPandas", "MapInPandas", "MapInArrow"}
AGGREGATES = {"HashAggregate", "SortAggregate", "ObjectHashAggregate"}
LIMITS = {"TakeOrderedAndProject", "GlobalLimit", "LocalLimit", "CollectLimit"}
# Dense numbering gathers one row per range of the order keys.
BUCKET_KEY = "_range"


def _children(node):
    seq = node.children()
    return [seq.apply(i) for i in range(seq.size())]


def _nodes(node):
    stack = [node]
    while stack:
        n = stack.pop()
        yield n
        stack.extend(_children(n))


def _grouping(node):
    seq = node.groupingExpressions()
    return [seq.apply(i).toString() for i in range(seq.size())]


def _bounded(node):
    """Whether the single-child chain below ``node`` reaches a global
    aggregate, a limit, or a numbering-bucket aggregate before anything
    that could carry every input row."""
    while True:
        name = node.nodeName()
        if name in LIMITS:
            return True
        if name in AGGREGATES:
            keys = _grouping(node)
            return not keys or all(k.startswith(BUCKET_KEY) for k in keys)
        kids = _children(node)
        if len(kids) != 1:
            return False
        node = kids[0]


SEAT_SCANS = {"passengers": {"booking_number", "seat_id"}, "bookings": {"booking_number", "flight_code"}}


def _table_of(scan):
    path = scan.relation().location().rootPaths().apply(0).toString()
    return path.rstrip("/").rsplit("/", 1)[-1].removesuffix(".parquet")


def _hinted(df):
    return "broadcast" in df._jdf.queryExecution().analyzed().toString().lower()


def test_broadcast_bounded_by_its_source(spark):
    from pyspark.sql import functions as F

    from flightops.operators.integrity import broadcast_if_small

    source = spark.range(10)
    derived = source.select((F.col("id") * 2).alias("twice"))
    assert _hinted(broadcast_if_small(derived, max_rows=10, source=source))
    # ten source rows with up to two rows each could exceed ten rows
    assert not _hinted(broadcast_if_small(derived, max_rows=10, source=source, rows_per_source_row=2))
    assert _hinted(broadcast_if_small(derived, max_rows=20, source=source, rows_per_source_row=2))
    assert not _hinted(broadcast_if_small(derived, max_rows=9, source=source))
    assert not _hinted(broadcast_if_small(spark.range(50), max_rows=49))


def test_passenger_lists_stay_out_of_exchanges(spark):
    """The booking checks need only counts of the lists, the widest column."""
    tables = [read_table(spark, data_dir("sf0.001"), t) for t in ("booking_requests", "flights", "flight_schedules", "bookings")]
    before = {k: spark.conf.get(k) for k in ("spark.sql.adaptive.enabled", "spark.sql.autoBroadcastJoinThreshold")}
    try:
        spark.conf.set("spark.sql.adaptive.enabled", "false")
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        plan = round_trip_checks(*tables)._jdf.queryExecution().executedPlan()
        moved = [n.output().mkString(",") for n in _nodes(plan) if "Exchange" in n.nodeName() or "Join" in n.nodeName()]
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    assert moved and not any("manifest" in columns for columns in moved)


def test_loads_never_broadcast_the_flights(spark):
    requests, crews, flights, schedules, employees = (
        read_table(spark, data_dir("sf0.001"), n) for n in ("booking_requests", "crew_requests", "flights", "flight_schedules", "employees"))
    routes = with_route_check(requests, flights, schedules)._jdf.queryExecution().sparkPlan().toString()
    orphans = crew_orphans(crews, flights, employees)._jdf.queryExecution().sparkPlan().toString()
    assert routes.count("SortMergeJoin [") == 2 and orphans.count("SortMergeJoin [flight_code") == 1
