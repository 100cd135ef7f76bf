"""Reports over the stored reservation tables: bookings per day, card and
cardholder summaries, travellers, aircraft use, routes and load factors,
top-k rankings, lead times and boarding lists.

All are grouped aggregates with map-side combining. Top-k reports sort with
a limit, which Spark runs as a per-partition top-k followed by a merge of
k rows per partition, never a global sort of the whole table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flightops.functions import duration_minutes, fold_trim, midnight, month_start
from flightops.operators.admission import route_summary
from flightops.operators.integrity import broadcast_if_small
from flightops.operators.seating import booked_flights, flight_occupancy, passengers_on_flights

MICROS_PER_DAY = 86_400_000_000


def daily_booking_counts(bookings: DataFrame) -> DataFrame:
    """Bookings and distinct booked flights per calendar day of booking."""
    return (
        bookings.where(F.col("time_of_booking").isNotNull())
        .groupBy(F.to_date("time_of_booking").alias("booking_date"))
        .agg(F.count(F.lit(1)).alias("bookings"), F.countDistinct("flight_code").alias("flights"))
    )


def card_issuer_share(bookings: DataFrame) -> DataFrame:
    """Bookings per card issuer (without case and surrounding spaces) and
    its share of all bookings with an issuer."""
    per_issuer = (
        bookings.where(F.col("card_issued_by").isNotNull())
        .groupBy(fold_trim("card_issued_by").alias("issuer"))
        .agg(F.count(F.lit(1)).alias("bookings"))
    )
    total = per_issuer.agg(F.sum("bookings").alias("_total"))
    return per_issuer.crossJoin(F.broadcast(total)).select(
        "issuer", "bookings", (F.col("bookings") / F.col("_total")).alias("share")
    )


def cardholder_booking_history(bookings: DataFrame) -> DataFrame:
    """Per cardholder (without case and surrounding spaces): bookings,
    distinct flights, first and last booking time."""
    return (
        bookings.where(F.col("cardholders_name").isNotNull())
        .groupBy(fold_trim("cardholders_name").alias("cardholder"))
        .agg(
            F.count(F.lit(1)).alias("bookings"),
            F.countDistinct("flight_code").alias("flights"),
            F.min("time_of_booking").alias("first_booked"),
            F.max("time_of_booking").alias("last_booked"),
        )
    )


def traveller_trip_counts(passengers: DataFrame, bookings: DataFrame) -> DataFrame:
    """Per person id: passenger rows, distinct bookings, distinct flights of
    stored bookings and distinct names used."""
    # A booking has one flight. So rows are combined by booking, then by flight, then by
    # person, instead of being copied for each of the distinct counts.
    rows = passengers.where(F.col("person_id").isNotNull())
    per_booking = rows.select("person_id", "booking_number").join(
        bookings.select("booking_number", "flight_code"), "booking_number", "left"
    ).groupBy("person_id", "booking_number", "flight_code").agg(F.count(F.lit(1)).alias("_rows"))
    per_flight = per_booking.groupBy("person_id", "flight_code").agg(
        F.sum("_rows").alias("_rows"), F.count("booking_number").alias("_bookings"))
    trips = per_flight.groupBy("person_id").agg(
        F.sum("_rows").alias("rows"), F.sum("_bookings").alias("bookings"), F.count("flight_code").alias("flights"))
    names = rows.select("person_id", "person_name").distinct().groupBy("person_id").agg(F.count("person_name").alias("names"))
    return trips.join(names, "person_id")


def aircraft_utilization(flights: DataFrame) -> DataFrame:
    """Per aircraft and month: flights, parsed planned minutes and the number
    of durations that did not parse."""
    minutes = duration_minutes("flight_time")
    return (
        flights.where(F.col("aircraft_id").isNotNull() & F.col("flight_date").isNotNull())
        .groupBy("aircraft_id", month_start("flight_date").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("flights"),
            F.coalesce(F.sum(minutes.cast("bigint")), F.lit(0)).cast("bigint").alias("minutes"),
            F.count(F.when(minutes.isNull(), 1)).alias("unparsed"),
        )
    )


def routed_flights(flights: DataFrame, schedules: DataFrame) -> DataFrame:
    """Stored flights whose number has exactly one complete route, with the
    upper-cased route as originating_airport and destination_airport."""
    routes = route_summary(schedules).where(F.col("origin").isNotNull()).select(
        "flight_number", F.col("origin").alias("originating_airport"),
        F.col("destination").alias("destination_airport"),
    )
    return flights.join(broadcast_if_small(routes, source=schedules), "flight_number")


def passengers_per_flight(passengers: DataFrame, bookings: DataFrame) -> DataFrame:
    """Passenger rows per flight code, over stored bookings."""
    return passengers_on_flights(passengers, bookings).groupBy("flight_code").agg(
        F.count(F.lit(1)).alias("passengers")
    )


def passengers_per_route_month(flights: DataFrame, schedules: DataFrame, bookings: DataFrame,
                               passengers: DataFrame) -> DataFrame:
    """Flights and passenger rows per route and month of flight."""
    routed = routed_flights(flights.where(F.col("flight_date").isNotNull()), schedules)
    counted = routed.join(passengers_per_flight(passengers, bookings), "flight_code", "left")
    return counted.groupBy(
        "originating_airport", "destination_airport", month_start("flight_date").alias("month")
    ).agg(
        F.count(F.lit(1)).alias("flights"),
        F.coalesce(F.sum("passengers"), F.lit(0)).cast("bigint").alias("passengers"),
    )


def route_load_factor(flights: DataFrame, schedules: DataFrame, seats: DataFrame, bookings: DataFrame,
                      passengers: DataFrame) -> DataFrame:
    """Seats offered, seats occupied and their ratio per route and month."""
    routed = routed_flights(flights.where(F.col("flight_date").isNotNull()), schedules)
    occupancy = flight_occupancy(flights, seats, passengers, bookings).select("flight_code", "seats", "occupied")
    per_month = routed.join(occupancy, "flight_code").groupBy(
        "originating_airport", "destination_airport", month_start("flight_date").alias("month")
    ).agg(F.sum("seats").cast("bigint").alias("seats"), F.sum("occupied").cast("bigint").alias("occupied"))
    return per_month.withColumn(
        "load_factor", F.when(F.col("seats") > 0, F.col("occupied") / F.col("seats"))
    )


def _ranked(df: DataFrame, k: int, order: list) -> DataFrame:
    """The first k rows in ``order`` with their 1-based ``rank``."""
    top = df.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_routes_by_passengers(flights: DataFrame, schedules: DataFrame, bookings: DataFrame,
                             passengers: DataFrame, k: int = 10) -> DataFrame:
    """The k routes carrying the most passenger rows, ties by airports."""
    routed = routed_flights(flights, schedules).select("flight_code", "originating_airport", "destination_airport")
    per_route = routed.join(passengers_per_flight(passengers, bookings), "flight_code").groupBy(
        "originating_airport", "destination_airport"
    ).agg(F.sum("passengers").cast("bigint").alias("passengers"))
    order = [F.col("passengers").desc(), F.col("originating_airport").asc(), F.col("destination_airport").asc()]
    return _ranked(per_route.where(F.col("passengers") > 0), k, order).select(
        "rank", "originating_airport", "destination_airport", "passengers"
    )


def busiest_flights_top_k(flights: DataFrame, bookings: DataFrame, passengers: DataFrame, k: int = 20) -> DataFrame:
    """The k stored flights with the most passenger rows, ties by lower code."""
    per_flight = passengers_per_flight(passengers, bookings).join(flights.select("flight_code"), "flight_code")
    order = [F.col("passengers").desc(), F.col("flight_code").asc()]
    return _ranked(per_flight, k, order).select("rank", "flight_code", "passengers")


def booking_lead_days(bookings: DataFrame, flights: DataFrame) -> DataFrame:
    """Bookings on stored flights with ``lead_days``: flight date at midnight
    minus booking time, in days as a fraction (negative when booked after)."""
    joined = bookings.select("flight_code", "time_of_booking").join(
        flights.select("flight_code", "flight_number", "flight_date"), "flight_code"
    ).where(F.col("time_of_booking").isNotNull() & F.col("flight_date").isNotNull())
    # The difference of two zone-less times; timestamp_diff would go through the session's time zone.
    lead = midnight("flight_date") - F.col("time_of_booking")
    part = lambda unit: F.extract(F.lit(unit), lead)
    minutes = (part("DAY") * 24 + part("HOUR")) * 60 + part("MINUTE")
    micros = minutes.cast("bigint") * 60_000_000 + (part("SECOND") * 1_000_000).cast("bigint")
    return joined.withColumn("lead_days", micros / F.lit(MICROS_PER_DAY))


def booking_lead_time_stats(bookings: DataFrame, flights: DataFrame) -> DataFrame:
    """Per flight number: bookings, mean, least and greatest lead time."""
    return booking_lead_days(bookings, flights).groupBy("flight_number").agg(
        F.count(F.lit(1)).alias("bookings"),
        F.avg("lead_days").alias("lead_avg"),
        F.min("lead_days").alias("lead_min"),
        F.max("lead_days").alias("lead_max"),
    )


def approx_lead_time_quantiles(bookings: DataFrame, flights: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per flight number: exact count and approximate median and 90th
    percentile of lead time. ``percentile_approx`` keeps a bounded sketch per
    group; rank error is at most 1 / ``accuracy`` of the count."""
    quantiles = F.percentile_approx("lead_days", [0.5, 0.9], accuracy)
    return booking_lead_days(bookings, flights).groupBy("flight_number").agg(
        F.count(F.lit(1)).alias("n"), quantiles.alias("_q")
    ).select("flight_number", "n", F.col("_q")[0].alias("lead_p50"), F.col("_q")[1].alias("lead_p90"))


def approx_distinct_travellers_per_route(passengers: DataFrame, bookings: DataFrame, flights: DataFrame,
                                         schedules: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct person ids per route, from a HyperLogLog++ sketch
    per route (relative standard deviation ``rsd``)."""
    routed = routed_flights(flights, schedules).select("flight_code", "originating_airport", "destination_airport")
    carried = passengers_on_flights(passengers.where(F.col("person_id").isNotNull()), bookings).join(
        routed, "flight_code"
    )
    return carried.groupBy("originating_airport", "destination_airport").agg(
        F.approx_count_distinct("person_id", rsd).alias("travellers")
    )


def frequent_travellers(passengers: DataFrame, share: float = 0.01) -> DataFrame:
    """Person ids on at least ``share`` of all passenger rows with an id, with
    their row counts. Counting is a grouped aggregate with map-side
    combining, so a placeholder id on many rows costs no more than others."""
    ids = passengers.where(F.col("person_id").isNotNull())
    counts = ids.groupBy("person_id").agg(F.count(F.lit(1)).alias("rows"))
    total = ids.agg(F.count(F.lit(1)).alias("_n"))
    return counts.crossJoin(F.broadcast(total)).where(F.col("rows") >= F.col("_n") * share).select(
        "person_id", "rows"
    )


def passenger_list_per_flight(flights: DataFrame, bookings: DataFrame, passengers: DataFrame,
                              seats: DataFrame) -> DataFrame:
    """Every passenger row on a stored flight, with seat row and placement
    when the seat is on the flight's aircraft."""
    on_flight = passengers.join(booked_flights(bookings, flights, "flight_date", "flight_number"), "booking_number")
    seat_map = broadcast_if_small(seats.select("seat_id", "aircraft_id", "seat_row", "seat_placement"),
                                  source=seats)
    return on_flight.join(seat_map, ["seat_id", "aircraft_id"], "left").select(
        "flight_code", "flight_date", "flight_number", "booking_number", "person_name", "person_id",
        "seat_id", "seat_row", "seat_placement",
    )


def render_manifests(bookings: DataFrame, passengers: DataFrame) -> DataFrame:
    """Each stored booking's passengers written back as a delimited list:
    records ``name,person_id,seat_id,price_id`` (NULL written empty) sorted
    by their text and joined by ``|``; empty text without passengers."""
    record = F.concat_ws(
        ",",
        *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("person_name", "person_id", "seat_id", "price_id")],
    )
    lists = passengers.groupBy("booking_number").agg(
        F.array_join(F.array_sort(F.collect_list(record)), "|").alias("manifest"),
        F.count(F.lit(1)).alias("passengers"),
    )
    return bookings.select("booking_number").join(lists, "booking_number", "left").select(
        "booking_number",
        F.coalesce(F.col("manifest"), F.lit("")).alias("manifest"),
        F.coalesce(F.col("passengers"), F.lit(0)).cast("bigint").alias("passengers"),
    )
