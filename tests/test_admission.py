"""Flight admission with the cut-off at noon on Monday 2016-08-15."""

import datetime as dt

import pytest

from flightops.operators import admission
from flightops.sources import SCHEMAS, TableStore

AS_OF = "2016-08-15 12:00:00"
CASES = [  # flight number, scheduled weekdays, date, expected reason
    ("FA201", [2], dt.date(2016, 8, 16), None),
    ("FA202", [2], dt.date(2016, 8, 17), "wrong_weekday"),
    ("FA203", [7], dt.date(2016, 8, 21), None),
    ("FA204", [1], dt.date(2016, 8, 15), "past_date"),
    ("FA205", [2], dt.date(2016, 8, 14), "past_date"),
    ("FA206", [2, 3], dt.date(2016, 8, 17), None),
    ("FA207", [], dt.date(2016, 8, 17), None),
    ("FA208", [None], dt.date(2016, 8, 17), None),
    ("FA209", [2], None, None),
]


@pytest.fixture()
def store(spark, tmp_path):
    src = tmp_path / "src"
    weekdays = [(n, d) for n, days, _, _ in CASES for d in days]
    spark.createDataFrame(weekdays, SCHEMAS["schedule_weekdays"]).write.parquet(str(src / "schedule_weekdays.parquet"))
    spark.createDataFrame([(40, dt.date(2016, 1, 1), "FA201", "TF-A", "1:00")], SCHEMAS["flights"]).write.parquet(
        str(src / "flights.parquet"))
    candidates = [(i + 1, d, n, "TF-A", "2:30") for i, (n, _, d, _) in enumerate(CASES)]
    spark.createDataFrame(candidates, SCHEMAS["flight_candidates"]).write.parquet(
        str(src / "flight_candidates.parquet"))
    return TableStore(spark, str(src), str(tmp_path / "store"))


def test_raise_on_rejection_fails_on_evaluation(spark, store):
    checked = admission.check_flights(store.read("flight_candidates"), store.read("schedule_weekdays"), AS_OF)
    guarded = admission.raise_on_rejection(checked)
    with pytest.raises(Exception, match="incorrect weekday 2016-08-17"):
        guarded.collect()
    clean = admission.raise_on_rejection(checked.where("reject_reason IS NULL"))
    assert clean.count() == 6
