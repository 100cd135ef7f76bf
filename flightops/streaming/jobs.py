"""Structured Streaming versions of the write jobs and running counters.

The write jobs (admission, round-trip booking, crew loading, seat search)
process each micro-batch with ``foreachBatch`` through the same batch code
as their batch jobs. A micro-batch's verdicts are staged under its batch
id, and every append skips rows that the batch has already stored, so when a
restarted query replays the last unfinished batch, nothing is lost or written
twice, and no batch reads what earlier ones reported.

The seat allocation keeps the seats given on each flight in Spark's state store.

The counters (bookings per day, occupancy per flight) use Spark's own
streaming aggregation: the running counts live in the checkpointed state
store, and each trigger's updated rows are appended, keyed by batch id, to
a changes table. The current counts are the latest change per key.
No watermark is set, because late rows must still count in their own day;
the state holds one row per key, bounded by the size of the result.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightops.operators import allocation, booking, seating
from flightops.plans.admission import DEFAULT_AS_OF, VERDICT_COLUMNS, admit_into
from flightops.plans.booking import book_into
from flightops.plans.staff import assign_crews_into
from flightops.sources import SCHEMAS, TableStore
from flightops.sources.tables import table_path


def read_stream(spark: SparkSession, folder: str, name: str, files: str | None = None,
                files_per_trigger: int | None = None) -> DataFrame:
    """Parquet files arriving in ``folder`` read as a stream with the declared
    schema of table ``name``; ``files`` is a file-name pattern picking the
    table's files when the folder holds other tables too."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if files:
        reader = reader.option("pathGlobFilter", files)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(folder)


def _run(stream: DataFrame, handler, checkpoint: str, output_mode: str = "append") -> None:
    query = (
        stream.writeStream.outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(handler)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def admit_stream(store: TableStore, stream: DataFrame, as_of: str | datetime = DEFAULT_AS_OF) -> DataFrame:
    """Admit candidates batch by batch, appending admitted flights as they
    arrive; returns the verdicts once the available input is processed.

    Each batch numbers its admitted rows after the current stored maximum,
    so all codes together fill one gap-free range.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        run = f"stream-admission/{batch_id:012d}"
        verdicts = admit_into(store, as_of, candidates=batch, run=run)
        store.append_missing("admission_results", verdicts, ["row_id"], run)

    _run(stream, handle, f"{store.store}/_checkpoints/admission")
    return _results(store, "admission_results", VERDICT_COLUMNS)


def book_stream(store: TableStore, stream: DataFrame, legs: str = "both") -> DataFrame:
    """Book round-trip requests batch by batch; batches arrive in request_id
    order. A batch sees the bookings of earlier batches, and the leg keys
    earlier batches claimed, so its verdicts equal the batch job's."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        run = f"stream-bookings/{batch_id:012d}"
        claimed = store.appended("claimed_leg_keys")
        verdicts = book_into(store, legs, requests=batch, run=run, earlier_keys=claimed)
        checks = store.staged(f"{run}/checks")
        store.append_missing("claimed_leg_keys", booking.claimed_leg_keys(checks, batch), ["request_id", "leg"], run)
        store.append_missing("booking_results", verdicts, ["request_id"], run)

    _run(stream, handle, f"{store.store}/_checkpoints/bookings")
    return _results(store, "booking_results", booking.VERDICT_COLUMNS)


def crew_stream(store: TableStore, stream: DataFrame) -> DataFrame:
    """Validate and store crew rows batch by batch; batches arrive in row_id
    order, and each checks its pairs against the crews stored so far."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        run = f"stream-crews/{batch_id:012d}"
        verdicts = assign_crews_into(store, requests=batch, run=run)
        store.append_missing("crew_results", verdicts, ["row_id"], run)

    _run(stream, handle, f"{store.store}/_checkpoints/crews")
    return _results(store, "crew_results", ["row_id", "status", "reject_reason", "flight_crew_id"])


def seat_search_stream(store: TableStore, stream: DataFrame) -> DataFrame:
    """Answer seat requests batch by batch against the fixed stored tables;
    each answer is written once.

    Every flight's lowest free pairs and the (number, date) lookup are
    staged once before the first batch, so a batch joins its requests to
    two tables of flight size instead of reading the passengers again.
    """
    flights, seats = store.read("flights"), store.read("aircraft_seats")
    occupied = seating.occupied_seats(store.read("passengers"), store.read("bookings"))
    keys = store.stage("stream-seats/flight_keys", seating.flight_keys(flights))
    best = store.stage("stream-seats/lowest_free_pairs", seating.lowest_free_pairs(flights, seats, occupied))

    def handle(batch: DataFrame, batch_id: int) -> None:
        requests = batch.select("request_id", "flight_number", "flight_date", "query_mode")
        run = f"stream-seats/{batch_id:012d}"
        answers = store.stage(run, seating.answer_seat_requests(seating.resolve_flights(requests, flights, keys), best))
        store.append_missing("seat_answers", answers, ["request_id"], run)

    _run(stream, handle, f"{store.store}/_checkpoints/seats")
    return _results(store, "seat_answers", ["request_id", *seating.SEAT_COLUMNS, "reason"])


def seat_allocation_stream(store: TableStore, stream: DataFrame) -> DataFrame:
    """Give seat requests side-by-side pairs as they arrive, in any order; no
    two requests ever get the same seat.

    Spark's state store keeps the seats given on each flight, and its file sink lists
    an answer only once its batch is complete. So a batch reads no earlier answers, and one
    that stops half way is served again from the state before it.
    """
    flights, seats = store.read("flights"), store.read("aircraft_seats")
    keys = store.stage("stream-pairs/flight_keys", seating.flight_keys(flights))
    free = store.stage("stream-pairs/free_pairs", allocation.free_pair_lists(
        flights, seats, seating.occupied_seats(store.read("passengers"), store.read("bookings"))))
    answers = allocation.allocate_arrivals(stream, flights, keys, free)
    answers.writeStream.format("parquet").option("path", store.appended_path("pair_answers")).option(
        "checkpointLocation", f"{store.store}/_checkpoints/pairs").trigger(availableNow=True).start().awaitTermination()
    return _results(store, "pair_answers", ["request_id", "flight_code", "first_seat", "second_seat"])


def _results(store: TableStore, name: str, columns: list[str]) -> DataFrame:
    rows = store.appended(name)
    if rows is None:
        raise RuntimeError(f"the stream wrote no {name}")
    return rows.select(*columns)


def _append_changes(store: TableStore, name: str, keys: list[str]):
    def handle(batch: DataFrame, batch_id: int) -> None:
        store.append_missing(name, batch.withColumn("batch_id", F.lit(batch_id).cast("bigint")), ["batch_id", *keys], f"batch-{batch_id:012d}")

    return handle


def _latest(store: TableStore, name: str, keys: list[str]) -> DataFrame:
    changes = store.appended(name)
    values = [c for c in changes.columns if c not in ("batch_id", *keys)]
    return changes.groupBy(*keys).agg(*(F.max_by(c, "batch_id").alias(c) for c in values))


def daily_booking_counts_stream(store: TableStore, stream: DataFrame) -> DataFrame:
    """Bookings and distinct flights per booking day from a stream with late
    rows. State is kept per (day, flight); late rows update their own day."""
    per_day_flight = (
        stream.where(F.col("time_of_booking").isNotNull())
        .groupBy(F.to_date("time_of_booking").alias("booking_date"), F.col("flight_code"))
        .agg(F.count(F.lit(1)).alias("bookings"))
    )
    keys = ["booking_date", "flight_code"]
    _run(per_day_flight, _append_changes(store, "daily_changes", keys), f"{store.store}/_checkpoints/daily",
         output_mode="update")
    current = _latest(store, "daily_changes", keys)
    return current.groupBy("booking_date").agg(
        F.sum("bookings").cast("bigint").alias("bookings"), F.countDistinct("flight_code").alias("flights")
    )


def occupancy_stream(store: TableStore, stream: DataFrame) -> DataFrame:
    """Running passengers and occupied seats per stored flight as passenger
    rows stream in; bookings, flights and seat maps stay fixed.

    The stream is joined to the fixed bookings and flights, then counted per
    (flight, seat); the seat key is NULL for seatless rows, which still count
    as passengers. Occupied seats are the counted seats on the flight's
    aircraft.
    """
    flights = store.read("flights").select("flight_code", "aircraft_id")
    on_flights = stream.join(store.read("bookings").select("booking_number", "flight_code"), "booking_number").join(
        flights.select("flight_code"), "flight_code"
    )
    per_seat = on_flights.groupBy(
        "flight_code", F.col("seat_id").isNull().alias("seatless"),
        F.coalesce(F.col("seat_id"), F.lit(0)).alias("seat_key"),
    ).agg(F.count(F.lit(1)).alias("rows"))
    keys = ["flight_code", "seatless", "seat_key"]
    _run(per_seat, _append_changes(store, "occupancy_changes", keys), f"{store.store}/_checkpoints/occupancy",
         output_mode="update")
    current = _latest(store, "occupancy_changes", keys)
    seat_map = store.read("aircraft_seats").select(F.col("seat_id").alias("seat_key"), F.col("aircraft_id").alias("_a"))
    held = current.join(flights, "flight_code").join(seat_map, "seat_key", "left")
    on_aircraft = ~F.col("seatless") & F.col("_a").isNotNull() & (F.col("_a") == F.col("aircraft_id"))
    return held.groupBy("flight_code").agg(
        F.sum("rows").cast("bigint").alias("passengers"),
        F.count(F.when(on_aircraft, 1)).alias("occupied"),
    )


def _table_stream(spark: SparkSession, root: str, name: str, files_per_trigger: int | None = None) -> DataFrame:
    """A stored table in ``root`` read as a stream, be it a file or a folder of
    files.

    By default all files make one batch. With ``files_per_trigger`` Spark takes
    them by the time they were written, so whoever wants the ids of the batch
    job must write files in id order.
    """
    path = table_path(root, name)
    if spark.read.schema(SCHEMAS[name]).parquet(path).inputFiles()[0].endswith(f"/{name}.parquet"):
        return read_stream(spark, root, name, f"{name}.parquet", files_per_trigger)
    return read_stream(spark, path, name, files_per_trigger=files_per_trigger)


def stream_flight_admission(spark: SparkSession, root: str, as_of: str | datetime = DEFAULT_AS_OF,
                            store: TableStore | None = None,
                 files_per_trigger: int | None = None) -> DataFrame:
    store = store or TableStore.fresh(spark, root, "stream_flight_admission")
    return admit_stream(store, _table_stream(spark, root, "flight_candidates", files_per_trigger), as_of)


def stream_round_trip_bookings(spark: SparkSession, root: str, store: TableStore | None = None,
                 files_per_trigger: int | None = None) -> DataFrame:
    store = store or TableStore.fresh(spark, root, "stream_round_trip_bookings")
    return book_stream(store, _table_stream(spark, root, "booking_requests", files_per_trigger))


def stream_crew_assignments(spark: SparkSession, root: str, store: TableStore | None = None,
                 files_per_trigger: int | None = None) -> DataFrame:
    store = store or TableStore.fresh(spark, root, "stream_crew_assignments")
    return crew_stream(store, _table_stream(spark, root, "crew_requests", files_per_trigger))


def stream_seat_search(spark: SparkSession, root: str, store: TableStore | None = None,
                 files_per_trigger: int | None = None) -> DataFrame:
    store = store or TableStore.fresh(spark, root, "stream_seat_search")
    return seat_search_stream(store, _table_stream(spark, root, "seat_requests", files_per_trigger))


def stream_seat_allocation(spark: SparkSession, root: str, store: TableStore | None = None,
                           files_per_trigger: int | None = None) -> DataFrame:
    store = store or TableStore.fresh(spark, root, "stream_seat_allocation")
    return seat_allocation_stream(store, _table_stream(spark, root, "seat_requests", files_per_trigger))


def stream_daily_booking_counts(spark: SparkSession, root: str, store: TableStore | None = None,
                 files_per_trigger: int | None = None) -> DataFrame:
    store = store or TableStore.fresh(spark, root, "stream_daily_booking_counts")
    return daily_booking_counts_stream(store, _table_stream(spark, root, "bookings", files_per_trigger))


def stream_occupancy_counts(spark: SparkSession, root: str, store: TableStore | None = None,
                 files_per_trigger: int | None = None) -> DataFrame:
    store = store or TableStore.fresh(spark, root, "stream_occupancy_counts")
    return occupancy_stream(store, _table_stream(spark, root, "passengers", files_per_trigger))
