"""Round-trip booking: routes of flights, request validation, passenger-list
parsing, booking keys and the booking job itself.

A booking request names an outbound and a return flight, a booking time,
the card fields and a passenger list written as text: records separated by
``|``, fields by ``,`` in the order name, person id, seat id, price id.

Scale notes:

* Route data is fixed reference data; it is summarised per flight number,
  joined to the flights once, and that per-flight route table is what the
  requests join to, twice (one per leg).
* The passenger list is checked inside each request row with higher-order
  array functions, so the verdict needs no explode, no shuffle and no join
  back. Only booked requests are exploded into passenger rows.
* The duplicate check groups leg keys once; map-side combining keeps a key
  shared by many requests from landing in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightops.functions import (
    BOOKING_KEY_COLS,
    CARD_ISSUER_MAX,
    CARDHOLDER_MAX,
    MANIFEST_RECORD_MAX,
    PERSON_ID_MAX,
    PERSON_NAME_MAX,
    booking_key,
    complete,
    digits_bigint,
)
from flightops.operators.admission import route_summary
from flightops.operators.integrity import assign_ids, broadcast_if_small, growing

RECORD_SEPARATOR = r"[|]"
FIELD_SEPARATOR = ","

VERDICT_COLUMNS = ["request_id", "status", "reject_reason", "outbound_booking_number",
                   "return_booking_number", "passengers"]
NEW_BOOKING_COLUMNS = ["booking_number", "request_id", "leg", "flight_code", "time_of_booking",
                       "card_issued_by", "cardholders_name"]
NEW_PASSENGER_COLUMNS = ["booking_number", "record_no", "person_name", "person_id", "seat_id", "price_id"]


def flight_routes(flights: DataFrame, schedules: DataFrame) -> DataFrame:
    """Every stored flight with each distinct upper-cased route of its number."""
    routes = schedules.select(
        "flight_number",
        F.upper("originating_airport").alias("originating_airport"),
        F.upper("destination_airport").alias("destination_airport"),
    ).distinct()
    routes = broadcast_if_small(routes, source=schedules)
    return flights.select("flight_code", "flight_number").join(routes, "flight_number").select(
        "flight_code", "flight_number", "originating_airport", "destination_airport"
    )


def leg_routes(flights: DataFrame, schedules: DataFrame) -> DataFrame:
    """Per stored flight whose number has a schedule row: ``routes`` and the
    single complete route as ``origin`` and ``destination`` (else NULL)."""
    summary = broadcast_if_small(route_summary(schedules).select("flight_number", "routes", "origin", "destination"),
                                 source=schedules)
    return flights.select("flight_code", "flight_number").join(summary, "flight_number").drop("flight_number")


def with_route_check(requests: DataFrame, flights: DataFrame, schedules: DataFrame) -> DataFrame:
    """Add ``route_reason``: ``unknown_flight`` if either code is NULL, not
    stored, or its number has no schedule row; else ``route_mismatch`` unless
    each leg has one complete route and each starts where the other ends."""
    legs = growing(leg_routes(flights, schedules))
    out = legs.select(F.col("flight_code"), *[F.col(c).alias(f"_out_{c}") for c in ("routes", "origin", "destination")])
    ret = legs.select(F.col("flight_code").alias("return_code"),
                      *[F.col(c).alias(f"_ret_{c}") for c in ("routes", "origin", "destination")])
    joined = requests.join(out, "flight_code", "left").join(ret, "return_code", "left")
    unknown = F.col("_out_routes").isNull() | F.col("_ret_routes").isNull()
    mirrored = F.coalesce(
        (F.col("_out_origin") == F.col("_ret_destination")) & (F.col("_out_destination") == F.col("_ret_origin")),
        F.lit(False),
    )
    reason = F.when(unknown, "unknown_flight").when(~mirrored, "route_mismatch")
    return joined.withColumn("route_reason", reason).drop(
        *[f"_{leg}_{c}" for leg in ("out", "ret") for c in ("routes", "origin", "destination")]
    )


def record_pieces(manifest: Column) -> Column:
    """The non-blank records of a passenger list, as an array of text."""
    return F.filter(F.split(manifest, RECORD_SEPARATOR, -1), lambda p: F.trim(p) != "")


def record_fields(piece: Column) -> Column:
    return F.split(piece, FIELD_SEPARATOR, -1)


def record_ok(piece: Column) -> Column:
    """Whether one record is well formed: four fields, digit-only seat and
    price ids that fit a bigint, and the record, name and person id within
    their lengths in characters."""
    fields = record_fields(piece)
    return (
        (F.size(fields) == 4)
        & digits_bigint(F.get(fields, 2)).isNotNull()
        & digits_bigint(F.get(fields, 3)).isNotNull()
        & (F.char_length(piece) <= MANIFEST_RECORD_MAX)
        & (F.char_length(F.get(fields, 0)) <= PERSON_NAME_MAX)
        & (F.char_length(F.get(fields, 1)) <= PERSON_ID_MAX)
    )


def manifest_summary(manifest: Column) -> tuple[Column, Column]:
    """(number of records, whether any record is malformed) of a list."""
    pieces = record_pieces(manifest)
    records = F.coalesce(F.size(pieces), F.lit(0)).cast("int")
    malformed = F.coalesce(F.exists(pieces, lambda p: ~record_ok(p)), F.lit(False))
    return records, malformed


def parse_manifests(requests: DataFrame, *kept: str) -> DataFrame:
    """One row per non-blank record of each request's passenger list, with the
    columns ``kept`` of the request.

    ``record_no`` is the record's 1-based position among all pieces, blank
    ones included. Malformed records carry NULL in the parsed columns. Names
    and person ids keep their spaces and case.
    """
    pieces = requests.select(
        "request_id", *kept, F.posexplode(F.split("manifest", RECORD_SEPARATOR, -1)).alias("_pos", "_piece")
    ).where(F.trim("_piece") != "")
    fields = record_fields(F.col("_piece"))
    ok = record_ok(F.col("_piece"))
    return pieces.select(
        "request_id", *kept,
        (F.col("_pos") + 1).cast("int").alias("record_no"),
        F.when(ok, F.get(fields, 0)).alias("person_name"),
        F.when(ok, F.get(fields, 1)).alias("person_id"),
        F.when(ok, digits_bigint(F.get(fields, 2))).alias("seat_id"),
        F.when(ok, digits_bigint(F.get(fields, 3))).alias("price_id"),
        (~ok).alias("malformed"),
    )


def request_legs(requests: DataFrame) -> DataFrame:
    """Two rows per request, ``leg`` outbound then return, with the leg's
    booking key columns."""
    legs = F.explode(F.array(
        F.struct(F.lit("outbound").alias("leg"), F.lit(0).alias("leg_no"), F.col("flight_code").alias("code")),
        F.struct(F.lit("return").alias("leg"), F.lit(1).alias("leg_no"), F.col("return_code").alias("code")),
    ))
    exploded = requests.select("request_id", "time_of_booking", "card_issued_by", "cardholders_name",
                               legs.alias("_leg"))
    return exploded.select(
        "request_id", "_leg.leg", "_leg.leg_no",
        *booking_key(F.col("_leg.code"), "time_of_booking", "card_issued_by", "cardholders_name"),
    )


def stored_booking_keys(bookings: DataFrame) -> DataFrame:
    """Per complete natural key of the stored bookings: ``matches`` and the
    lowest ``booking_number``."""
    keys = bookings.select(
        "booking_number", *booking_key("flight_code", "time_of_booking", "card_issued_by", "cardholders_name")
    ).where(complete(BOOKING_KEY_COLS))
    return keys.groupBy(*BOOKING_KEY_COLS).agg(
        F.count(F.lit(1)).alias("matches"), F.min("booking_number").alias("first_booking_number")
    )


def resolve_booking_numbers(requests: DataFrame, bookings: DataFrame) -> DataFrame:
    """Each request leg's stored booking number, found by natural key."""
    legs = request_legs(requests)
    found = legs.join(stored_booking_keys(bookings), BOOKING_KEY_COLS, "left")
    matches = F.coalesce(F.col("matches"), F.lit(0)).cast("bigint")
    return found.select(
        "request_id", "leg",
        F.when(matches == 1, F.col("first_booking_number")).alias("booking_number"),
        matches.alias("matches"),
        F.when(matches > 1, "ambiguous_booking").alias("reason"),
    )


def repeated_leg_keys(legs: DataFrame, bookings: DataFrame, earlier_keys: DataFrame | None = None) -> DataFrame:
    """Per request with a leg key that repeats a stored booking's key or a
    leg key of a lower request_id: ``repeats_stored`` and ``first_request_id``
    (the lowest lower request_id sharing a key, NULL if none).

    ``earlier_keys`` holds leg keys of requests from earlier batches, all
    with lower request_ids; a match with them counts as stored.
    """
    keyed = legs.where(complete(BOOKING_KEY_COLS))
    stored = bookings.select(
        *booking_key("flight_code", "time_of_booking", "card_issued_by", "cardholders_name")
    ).where(complete(BOOKING_KEY_COLS))
    if earlier_keys is not None:
        stored = stored.unionByName(earlier_keys.select(*BOOKING_KEY_COLS))
    stored = stored.distinct().withColumn("_stored", F.lit(True))
    firsts = keyed.groupBy(*BOOKING_KEY_COLS).agg(F.min("request_id").alias("_key_first"))
    per_leg = keyed.join(firsts, BOOKING_KEY_COLS).join(stored, BOOKING_KEY_COLS, "left")
    earlier = F.when(F.col("_key_first") < F.col("request_id"), F.col("_key_first"))
    per_request = per_leg.groupBy("request_id").agg(
        F.max(F.col("_stored").isNotNull()).alias("repeats_stored"),
        F.min(earlier).alias("first_request_id"),
    )
    return per_request.where(F.col("repeats_stored") | F.col("first_request_id").isNotNull())


def request_checks(requests: DataFrame, flights: DataFrame, schedules: DataFrame) -> DataFrame:
    """The checks of ``round_trip_checks`` that look at one request alone: its
    columns but for the passenger list, ``passengers`` and ``reason``.

    The passenger lists, the widest column, are summed up before any join.
    """
    records, malformed = manifest_summary(F.col("manifest"))
    summed = requests.select(
        "request_id", "flight_code", "return_code", "time_of_booking", "card_issued_by", "cardholders_name",
        records.alias("passengers"), malformed.alias("_malformed"),
    )
    return with_route_check(summed, flights, schedules).select(
        "request_id", "flight_code", "return_code", "time_of_booking", "card_issued_by", "cardholders_name", "passengers",
        F.coalesce(
            F.col("route_reason"),
            F.when(F.col("time_of_booking").isNull() | F.col("card_issued_by").isNull()
                   | F.col("cardholders_name").isNull(), "null_value"),
            F.when((F.char_length("card_issued_by") > CARD_ISSUER_MAX)
                   | (F.char_length("cardholders_name") > CARDHOLDER_MAX), "too_long"),
            F.when(F.col("_malformed"), "malformed_manifest"),
        ).alias("reason"),
    )


def round_trip_checks(requests: DataFrame, flights: DataFrame, schedules: DataFrame,
                      bookings: DataFrame, earlier_keys: DataFrame | None = None) -> DataFrame:
    """One row per request with its ``reject_reason`` (NULL when it books) and
    ``passengers``, the number of records in its list.

    Checks, first failing wins: ``unknown_flight``, ``route_mismatch``,
    ``null_value`` (time or a card field missing), ``too_long`` (card fields
    over their limits), ``malformed_manifest``, ``duplicate_booking`` (a leg
    key repeats a stored booking or a leg of a lower request that passed the
    earlier checks, or one of ``earlier_keys`` from earlier batches).
    """
    checked = request_checks(requests, flights, schedules)
    passing = checked.where(F.col("reason").isNull())
    repeated = repeated_leg_keys(request_legs(passing), bookings, earlier_keys).select(
        "request_id", F.lit(True).alias("_duplicate")
    )
    return checked.join(repeated, "request_id", "left").select(
        "request_id",
        F.coalesce(F.col("reason"), F.when(F.col("_duplicate"), "duplicate_booking")).alias("reject_reason"),
        "passengers",
    )


def claimed_leg_keys(checks: DataFrame, requests: DataFrame) -> DataFrame:
    """Leg keys of the requests that passed every check but the duplicate
    check; a later batch of requests must treat them as taken."""
    passed = checks.where(F.col("reject_reason").isNull() | (F.col("reject_reason") == "duplicate_booking"))
    legs = request_legs(requests.join(passed.select("request_id"), "request_id", "left_semi"))
    return legs.where(complete(BOOKING_KEY_COLS)).select("request_id", "leg", *BOOKING_KEY_COLS)


def number_bookings(checks: DataFrame, first_booking_number: int) -> DataFrame:
    """Verdicts from checks: booked requests get two booking numbers from
    ``first_booking_number`` on, by request_id, outbound first."""
    booked = checks.where(F.col("reject_reason").isNull()).select("request_id")
    ranks = assign_ids(booked, "_rank", ["request_id"], start=0)
    outbound = F.lit(first_booking_number) + 2 * F.col("_rank")
    return checks.join(growing(ranks), "request_id", "left").select(
        "request_id",
        F.when(F.col("reject_reason").isNull(), "booked").otherwise("rejected").alias("status"),
        "reject_reason",
        outbound.cast("bigint").alias("outbound_booking_number"),
        (outbound + 1).cast("bigint").alias("return_booking_number"),
        "passengers",
    )


def create_bookings(verdicts: DataFrame, requests: DataFrame) -> DataFrame:
    """The two booking rows of each booked request, card fields unchanged."""
    booked = verdicts.where(F.col("status") == "booked").select(
        "request_id", "outbound_booking_number", "return_booking_number"
    )
    legs = F.explode(F.array(
        F.struct(F.lit("outbound").alias("leg"), F.col("outbound_booking_number").alias("booking_number"),
                 F.col("flight_code").alias("flight_code")),
        F.struct(F.lit("return").alias("leg"), F.col("return_booking_number").alias("booking_number"),
                 F.col("return_code").alias("flight_code")),
    ))
    return (
        growing(booked).join(requests, "request_id")
        .select("request_id", "time_of_booking", "card_issued_by", "cardholders_name", legs.alias("_leg"))
        .select("_leg.booking_number", "request_id", "_leg.leg", "_leg.flight_code", "time_of_booking",
                "card_issued_by", "cardholders_name")
    )


def attach_passengers(verdicts: DataFrame, requests: DataFrame, legs: str = "both", return_seats: bool = True) -> DataFrame:
    """Every parsed record of each booked request on its new bookings.

    ``legs='both'`` puts everyone on the outbound and the return booking;
    ``legs='outbound'`` leaves the return booking empty. Without ``return_seats``
    nobody has a seat on the return flight yet.
    """
    if legs not in ("both", "outbound"):
        raise ValueError(f"unknown legs {legs!r}")
    numbers = ["outbound_booking_number", "return_booking_number"][:2 if legs == "both" else 1]
    booked = verdicts.where(F.col("status") == "booked").select("request_id", F.array(*numbers).alias("_numbers"))
    records = parse_manifests(requests.select("request_id", "manifest").join(growing(booked), "request_id"), "_numbers")
    people = records.withColumn("booking_number", F.explode("_numbers"))
    if not return_seats:
        people = people.withColumn("seat_id", F.when(F.col("booking_number") == F.get("_numbers", 0), F.col("seat_id")))
    return people.select(*NEW_PASSENGER_COLUMNS)
