"""Reference SQL for DuckDB, one file per query under ``sql/``.

Each file states a query's result in plain SQL over the stored tables,
written in a different shape from the Spark plan (self-joins where the plan
uses windows, correlated subqueries where it uses anti-joins), so that a
mistake in one is unlikely to be repeated in the other. The tests run both
and compare the rows.
"""

from __future__ import annotations

from importlib import resources


# Streaming jobs whose final result, after the whole table has arrived in
# one batch, is the result of a batch query.
SAME_RESULT = {
    "stream_flight_admission": "admit_flights",
    "stream_round_trip_bookings": "book_round_trips",
    "stream_crew_assignments": "assign_crews",
    "stream_seat_search": "first_seat_pair",
    "stream_daily_booking_counts": "daily_booking_counts",
}


def reference_sql() -> dict[str, str]:
    """Query name to SQL text."""
    folder = resources.files("flightops.plans") / "sql"
    sql = {p.name[:-4]: p.read_text() for p in folder.iterdir() if p.name.endswith(".sql")}
    sql.update({stream: sql[batch] for stream, batch in SAME_RESULT.items()})
    return sql
