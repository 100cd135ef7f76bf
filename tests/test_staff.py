"""Staff loading, crew checks and dense ids. Names are made up."""

import datetime as dt

from pyspark.sql import functions as F

from flightops.operators import integrity, staff
from flightops.operators.integrity import assign_ids, check_unique
from flightops.plans.staff import assign_crews_into, load_employees_into
from flightops.sources import SCHEMAS, TableStore, written


def test_ids_are_dense_and_independent_of_layout(spark):
    rows = spark.range(0, 5000).selectExpr("id * 7 + 3 AS row_id")
    expected = {3 + 7 * i: 100 + i for i in range(5000)}
    for parts in (1, 7):
        shuffled = rows.repartition(parts).sortWithinPartitions("row_id", ascending=False)
        got = assign_ids(shuffled, "new_id", ["row_id"], 100)
        assert {r["row_id"]: r["new_id"] for r in got.collect()} == expected


def test_one_outlying_key_leaves_the_ranges_even(spark, monkeypatch):
    rows = spark.range(10_000).unionAll(spark.createDataFrame([(10**15,)], "id bigint"))
    seen = []
    monkeypatch.setattr(integrity, "written", lambda df, name: seen.append(written(df, name)) or seen[-1])
    got = assign_ids(rows, "new_id", ["id"], 1)
    assert got.where("new_id != id + 1").collect() == [(10**15, 10_001)]
    sizes = [r["count"] for r in seen[0].groupBy("_range").count().collect()]
    assert max(sizes) <= 2 * sum(sizes) / len(sizes) and (len(sizes) > 1 or max(sizes) == 10_001)


def test_total_before_sums_values_with_nulls_first(spark):
    rows = spark.createDataFrame([(3, 5), (None, 7), (1, None), (2, 10)], "k bigint, v bigint")
    got = {r["k"]: r["before"] for r in integrity.total_before(rows, "before", ["k"], F.col("v")).collect()}
    assert got == {None: 0, 1: 7, 2: 7, 3: 17}


def test_load_employees(spark, tmp_path):
    src = tmp_path / "src"
    spark.createDataFrame([], SCHEMAS["employees"]).write.parquet(str(src / "employees.parquet"))
    new = [(i, f"Name{i}", "Jónsdóttir", 400000, "Cabin Crew") for i in range(1, 13)]
    new += [(13, "Þ" * 35, "Long", 1, None), (14, "Þ" * 36, "Long", 1, None), (15, "X", "Y", None, None),
            (16, "X", "Y", 1, "P" * 46), (17, "Name1", "Jónsdóttir", 400000, "Cabin Crew")]
    spark.createDataFrame(new, SCHEMAS["new_employees"]).write.parquet(str(src / "new_employees.parquet"))
    store = TableStore(spark, str(src), str(tmp_path / "store"))
    out = {r["row_id"]: (r["reject_reason"], r["employee_id"]) for r in load_employees_into(store).collect()}
    assert [out[i][1] for i in range(1, 14)] == list(range(1, 14))
    assert out[14] == ("too_long", None) and out[15] == ("null_value", None) and out[16] == ("too_long", None)
    assert out[17] == (None, 14)
    assert store.read("employees").count() == 14


def test_crews(spark, tmp_path):
    src = tmp_path / "src"
    spark.createDataFrame([(501, dt.date(2017, 2, 3), "FA111", "TF-ABC", "1:10"),
                           (502, dt.date(2017, 2, 9), "FA246", "TF-XYZ", "3:05")],
                          SCHEMAS["flights"]).write.parquet(str(src / "flights.parquet"))
    spark.createDataFrame([(i, "A", "B", 1, "Captain" if i == 1 else " cabin crew ") for i in range(1, 4)],
                          SCHEMAS["employees"]).write.parquet(str(src / "employees.parquet"))
    requests = [(1, 501, 1), (2, 501, 2), (3, 501, 1), (4, 99, 1), (5, 501, 9), (6, None, 1), (7, 502, 1), (8, 502, 3)]
    spark.createDataFrame(requests, SCHEMAS["crew_requests"]).write.parquet(str(src / "crew_requests.parquet"))
    store = TableStore(spark, str(src), str(tmp_path / "store"))
    out = {r["row_id"]: (r["reject_reason"], r["flight_crew_id"]) for r in assign_crews_into(store).collect()}
    assert out == {1: (None, 1), 2: (None, 2), 3: ("duplicate_key", None), 4: ("unknown_flight", None),
                   5: ("unknown_employee", None), 6: ("null_value", None), 7: (None, 3), 8: (None, 4)}
    assert store.read("flight_crews").count() == 4
    accepted = staff.accepted_crews(store.read("crew_requests"), store.read("flights"), store.read("employees"))
    comp = {r["flight_code"]: (r["captains"], r["cabin_crew"], r["others"], r["crew_size"])
            for r in staff.crew_composition_by_flight(accepted, store.read("employees")).collect()}
    assert comp == {501: (1, 1, 0, 2), 502: (1, 1, 0, 2)}


def test_unique_keys_among_rows_and_stored_ones(spark):
    rows = spark.createDataFrame([(1, "a", 1), (2, "a", 1), (3, "b", 1), (4, None, 1), (5, None, 1), (6, "c", 2)], "row_id int, k string, n int")
    stored = spark.createDataFrame([("b", 1), ("b", 1), (None, 1), ("c", 1)], "k string, n int")
    found = lambda df: {r["row_id"]: (r["duplicate_key"], r["first"]) for r in df.collect()}
    alone = {1: (False, 1), 2: (True, 1), 3: (False, 3), 4: (False, None), 5: (False, None), 6: (False, 6)}
    assert found(check_unique(rows, ["k", "n"], "row_id", "first")) == alone
    assert found(check_unique(rows, ["k", "n"], "row_id", "first", stored)) == alone | {3: (True, 3)}
