"""Seat search: occupied and vacant seats per flight, side-by-side pairs and
the first pair each seat request can take.

Shapes of the work, and why they hold at scale:

* Occupancy comes from passengers joined to bookings on the booking number,
  a shuffle on a key that is unique on the bookings side.
* Vacant seats are flights joined to the fleet's seat maps on the aircraft.
  The seat maps are fixed reference data, broadcast behind a size check, and
  the fan-out is produced only after the shuffle on the flight code.
* Pairs start from the fleet's side-by-side pairs (fixed reference data,
  ranked per aircraft) and the held seats; a held seat breaks at most two
  pairs. The free pairs of a flight are its aircraft's pairs less the
  broken ones, so listing them needs no sort, and the lowest free pair and
  the pair counts never list a flight's vacant seats at all: a flight with
  b broken pairs finds its answer among its aircraft's first b + 1 pairs.
  Their work grows with the passengers, not with flights times seats.
* Only the two-at-a-time pairing, which depends on each vacant seat's
  position, goes through vacant seats one by one. It does so along one list
  per flight, at most one aircraft's seats, so the fan-out is never sorted.
* Per-request answers join the requests to one precomputed answer per flight;
  requests for the same flight share it instead of repeating the search.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flightops.functions import AISLE, fold_case, is_true
from flightops.operators.integrity import broadcast_if_small

SEAT_COLUMNS = ["first_seat", "first_seat_placement", "second_seat", "second_seat_placement"]


def occupied_seats(passengers: DataFrame, bookings: DataFrame) -> DataFrame:
    """Distinct (flight_code, seat_id) held by some passenger, with ``holders``
    counting the passenger rows, repeats included."""
    held = passengers.where(F.col("seat_id").isNotNull()).select("booking_number", "seat_id")
    booked = bookings.where(F.col("flight_code").isNotNull()).select("booking_number", "flight_code")
    return (
        held.join(booked, "booking_number")
        .groupBy("flight_code", "seat_id")
        .agg(F.count(F.lit(1)).alias("holders"))
    )


def held_on_own_aircraft(flights: DataFrame, seats: DataFrame, occupied: DataFrame) -> DataFrame:
    """Held seats that belong to the flight's own aircraft: flight_code,
    aircraft_id, seat_id. A seat held on another aircraft's map changes
    nothing on this flight."""
    seat_owner = broadcast_if_small(seats.select("seat_id", F.col("aircraft_id").alias("_owner")), source=seats)
    return (
        occupied.select("flight_code", "seat_id")
        .join(seat_owner, "seat_id")
        .join(flights.select("flight_code", "aircraft_id"), "flight_code")
        .where(F.col("_owner") == F.col("aircraft_id"))
        .select("flight_code", "aircraft_id", "seat_id")
    )


def vacant_seats(flights: DataFrame, seats: DataFrame, occupied: DataFrame) -> DataFrame:
    """Seats of each flight's aircraft that nobody holds on that flight.

    The held seats that lie on the flight's own aircraft are gathered per
    flight first (at most one aircraft's seats each), joined to the flights
    on the flight code, and taken out of the aircraft's list of seats. The
    flights × seats fan-out, the largest result, is only then produced and
    never shuffled or sorted.
    """
    return vacant_seat_lists(flights, seats, occupied).select("flight_code", F.inline("vacant"))


def _seat_list() -> Column:
    return F.sort_array(F.collect_list(F.struct("seat_id", "seat_row", "seat_placement")))


def vacant_seat_lists(flights: DataFrame, seats: DataFrame, occupied: DataFrame) -> DataFrame:
    """``vacant_seats`` as one row per flight with a known aircraft: flight_code and
    the array ``vacant`` in order of seat_id, at most one aircraft's seats."""
    seat_map = broadcast_if_small(seats.groupBy("aircraft_id").agg(_seat_list().alias("_seats")), source=seats)
    planes = flights.select("flight_code", "aircraft_id")
    held = held_on_own_aircraft(flights, seats, occupied).groupBy("flight_code").agg(
        F.collect_set("seat_id").alias("_held")
    )
    return (
        planes.join(held, "flight_code", "left")
        .join(seat_map, "aircraft_id")
        .select("flight_code", F.filter("_seats", lambda s: ~F.coalesce(F.array_contains("_held", s["seat_id"]), F.lit(False))).alias("vacant"))
    )


def _both_aisle(first: Column, second: Column) -> Column:
    return is_true((fold_case(first) == AISLE) & (fold_case(second) == AISLE))


def seat_neighbours(vacant: DataFrame) -> DataFrame:
    """Each vacant seat with the next vacant seat of its flight in id order.

    Adds ``is_pair`` (the next seat is side by side: id one higher, same row),
    ``in_disjoint_two`` (the seat opens a two when vacant seats are taken two
    at a time), ``both_aisle`` and the next seat's columns. ``vacant`` is
    ``vacant_seat_lists``, or ``vacant_seats``, whose rows must be gathered again first.
    """
    if "vacant" not in vacant.columns:
        vacant = vacant.groupBy("flight_code").agg(_seat_list().alias("vacant"))
    with_next = F.transform("vacant", lambda s, at: F.struct(
        s["seat_id"].alias("seat_id"), s["seat_row"].alias("seat_row"), s["seat_placement"].alias("seat_placement"),
        F.get("vacant", at + 1).alias("_next"), (at + 1).alias("_pos")))
    return (
        vacant.select("flight_code", F.inline(with_next))
        .select(
            "flight_code",
            F.col("seat_id").alias("first_seat"),
            F.col("seat_placement").alias("first_seat_placement"),
            F.col("_next.seat_id").alias("second_seat"),
            F.col("_next.seat_placement").alias("second_seat_placement"),
            is_true(
                (F.col("_next.seat_id") == F.col("seat_id") + 1) & (F.col("_next.seat_row") == F.col("seat_row"))
            ).alias("is_pair"),
            (F.col("_pos") % 2 == 1).alias("in_disjoint_two"),
        )
        .withColumn("both_aisle", _both_aisle(F.col("first_seat_placement"), F.col("second_seat_placement")))
    )


def adjacent_seat_pairs(vacant: DataFrame, pairing: str = "sliding") -> DataFrame:
    """Side-by-side vacant pairs per flight.

    ``pairing='sliding'`` compares every vacant seat with the next one, so a
    run of k neighbours gives k - 1 overlapping pairs. ``pairing='disjoint'``
    compares only the 1st with the 2nd, the 3rd with the 4th, and so on, as a
    two-at-a-time scan does; its pairs are a subset of the sliding ones.
    """
    pairs = seat_neighbours(vacant).where("is_pair")
    if pairing == "disjoint":
        pairs = pairs.where("in_disjoint_two")
    elif pairing != "sliding":
        raise ValueError(f"unknown pairing {pairing!r}")
    return pairs.select("flight_code", "first_seat", "second_seat", "first_seat_placement",
                        "second_seat_placement", "both_aisle")


def strict_mode(mode: Column) -> Column:
    """Whether a request's aisle mode excludes pairs across an aisle.

    Mode 1 and a missing mode exclude them; every other value acts as 0.
    """
    return mode.isNull() | (mode == 1)


def apply_aisle_mode(pairs: DataFrame, mode: Column) -> DataFrame:
    """Drop the pairs a request's mode does not accept: in strict mode those
    whose placements are both aisle; a NULL placement is not aisle."""
    return pairs.where(~(strict_mode(mode) & F.col("both_aisle")))


def fleet_pairs(seats: DataFrame) -> DataFrame:
    """Every side-by-side pair of the fleet's seat maps, held or not: two seats
    of one aircraft whose ids differ by one, in the same (non-NULL) row.

    ``lenient_rank`` numbers an aircraft's pairs by first seat id from 1;
    ``strict_rank`` numbers those that are not two aisle seats, NULL for the
    others. The seat maps are fixed reference data, so this table is small
    and its per-aircraft windows are bounded by one seat map.
    """
    first = seats.select(
        "aircraft_id", F.col("seat_id").alias("first_seat"), F.col("seat_row").alias("_row"),
        F.col("seat_placement").alias("first_seat_placement"),
    )
    second = seats.select(
        F.col("aircraft_id").alias("_aircraft"), F.col("seat_id").alias("second_seat"),
        F.col("seat_row").alias("_next_row"), F.col("seat_placement").alias("second_seat_placement"),
    )
    pairs = first.join(
        second,
        (F.col("_aircraft") == F.col("aircraft_id"))
        & (F.col("second_seat") == F.col("first_seat") + 1)
        & (F.col("_next_row") == F.col("_row")),
    ).withColumn("both_aisle", _both_aisle(F.col("first_seat_placement"), F.col("second_seat_placement")))
    by_seat = Window.partitionBy("aircraft_id").orderBy("first_seat")
    by_kind = Window.partitionBy("aircraft_id", "both_aisle").orderBy("first_seat")
    return pairs.select(
        "aircraft_id", *SEAT_COLUMNS, "both_aisle",
        F.row_number().over(by_seat).alias("lenient_rank"),
        F.when(~F.col("both_aisle"), F.row_number().over(by_kind)).alias("strict_rank"),
    )


def broken_pairs(held: DataFrame, pairs: DataFrame, seats: DataFrame | None = None) -> DataFrame:
    """(flight_code, first_seat, both_aisle) of every fleet pair with a seat
    held on that flight. ``held`` is ``held_on_own_aircraft``; a held seat
    breaks the pair it opens and the pair it closes. ``seats``, the seat maps
    the pairs come from, bounds their size (one pair per seat at most)."""
    starts = held.select(
        "flight_code", "aircraft_id", F.explode(F.array(F.col("seat_id") - 1, F.col("seat_id"))).alias("first_seat")
    )
    keyed = broadcast_if_small(pairs.select("aircraft_id", "first_seat", "both_aisle"), source=seats)
    return starts.join(keyed, ["aircraft_id", "first_seat"]).select(
        "flight_code", "first_seat", "both_aisle"
    ).distinct()


def free_pairs(flights: DataFrame, seats: DataFrame, occupied: DataFrame) -> DataFrame:
    """Every free side-by-side pair of every flight: flight_code, the seat
    columns and ``both_aisle``.

    The flight's pairs are its aircraft's fleet pairs less those a held seat
    breaks. The broken ones are gathered per flight first (at most two per
    held seat, so one aircraft's pairs at most), joined on the flight code,
    and only then is each flight expanded against the broadcast pair table.
    The output is the only fan-out; no per-flight window or sort is needed.
    """
    pairs = fleet_pairs(seats)
    gone = broken_pairs(held_on_own_aircraft(flights, seats, occupied), pairs, seats).groupBy("flight_code").agg(
        F.collect_set("first_seat").alias("_broken")
    )
    keyed = broadcast_if_small(pairs.select("aircraft_id", *SEAT_COLUMNS, "both_aisle"), source=seats)
    return (
        flights.select("flight_code", "aircraft_id")
        .join(gone, "flight_code", "left")
        .join(keyed, "aircraft_id")
        .where(~F.coalesce(F.array_contains("_broken", F.col("first_seat")), F.lit(False)))
        .select("flight_code", "first_seat", "second_seat", "first_seat_placement", "second_seat_placement",
                "both_aisle")
    )


def pair_budgets(flights: DataFrame, broken: DataFrame) -> DataFrame:
    """Per flight with an aircraft: ``broken`` and ``broken_strict``, the
    number of its aircraft's pairs (and of its strict pairs) that a held
    seat breaks, 0 when none."""
    counts = broken.groupBy("flight_code").agg(
        F.count(F.lit(1)).alias("_b"), F.count(F.when(~F.col("both_aisle"), 1)).alias("_bs")
    )
    return flights.where(F.col("aircraft_id").isNotNull()).select("flight_code", "aircraft_id").join(
        counts, "flight_code", "left"
    ).select(
        "flight_code", "aircraft_id",
        F.coalesce(F.col("_b"), F.lit(0)).cast("int").alias("broken"),
        F.coalesce(F.col("_bs"), F.lit(0)).cast("int").alias("broken_strict"),
    )


def free_pairs_within(budgets: DataFrame, pairs: DataFrame, broken: DataFrame,
                      seats: DataFrame | None = None) -> DataFrame:
    """The free pairs among each flight's first ``lenient_upto`` pairs by
    ``lenient_rank`` and first ``strict_upto`` pairs by ``strict_rank``:
    flight_code, strict (which ranking found it), the seat columns and
    ``both_aisle``. ``budgets`` holds flight_code, aircraft_id and the two
    limits. The rows grow with the limits, never with the seat maps."""

    def ranks(strict: bool, upto: str) -> Column:
        return F.transform(F.sequence(F.lit(1), F.greatest(F.col(upto), F.lit(1))),
                           lambda r: F.struct(F.lit(strict).alias("strict"), r.alias("rank")))

    attempts = budgets.select(
        "flight_code", "aircraft_id",
        F.explode(F.concat(ranks(False, "lenient_upto"), ranks(True, "strict_upto"))).alias("_try"),
    ).select("flight_code", "aircraft_id", "_try.strict", "_try.rank")
    columns = [*SEAT_COLUMNS, "both_aisle"]
    lenient = pairs.select("aircraft_id", F.lit(False).alias("strict"), F.col("lenient_rank").alias("rank"), *columns)
    strict = pairs.where(F.col("strict_rank").isNotNull()).select(
        "aircraft_id", F.lit(True).alias("strict"), F.col("strict_rank").alias("rank"), *columns
    )
    # both rankings together hold at most two rows per seat of ``seats``
    ranked = broadcast_if_small(lenient.unionByName(strict), source=seats, rows_per_source_row=2)
    return attempts.join(ranked, ["aircraft_id", "strict", "rank"]).join(
        broken.select("flight_code", "first_seat"), ["flight_code", "first_seat"], "left_anti"
    ).select("flight_code", "strict", *columns)


def lowest_free_pairs(flights: DataFrame, seats: DataFrame, occupied: DataFrame) -> DataFrame:
    """Per flight with a free side-by-side pair: ``best_lenient``, its lowest
    pair, and ``best_strict``, its lowest pair that is not two aisle seats
    (NULL if none), each a struct of the seat columns.

    A flight whose held seats break b of its aircraft's pairs (b_strict of
    the strict ones) tries only the aircraft's first b + 1 pairs by
    ``lenient_rank`` and first b_strict + 1 by ``strict_rank``: at least one
    of them is free if any is, and the lowest free pair is among them. So the
    candidates grow with the held seats, never with the seat maps.
    """
    pairs = fleet_pairs(seats)
    broken = broken_pairs(held_on_own_aircraft(flights, seats, occupied), pairs, seats)
    budgets = pair_budgets(flights, broken).select(
        "flight_code", "aircraft_id",
        (F.col("broken") + 1).alias("lenient_upto"), (F.col("broken_strict") + 1).alias("strict_upto"),
    )
    free = free_pairs_within(budgets, pairs, broken, seats)
    return free.groupBy("flight_code").agg(
        F.min(_pair_struct(~F.col("strict"))).alias("best_lenient"),
        F.min(_pair_struct(F.col("strict"))).alias("best_strict"),
    )


def flight_keys(flights: DataFrame) -> DataFrame:
    """Per stored (flight_number, flight_date): ``_n`` flights with that
    number and date, the lowest code ``_code`` and its aircraft
    ``_aircraft``. One row per flight at most, so it can be computed once
    and reused by many batches of requests."""
    return flights.groupBy("flight_number", "flight_date").agg(
        F.count(F.lit(1)).alias("_n"),
        F.min("flight_code").alias("_code"),
        F.min_by("aircraft_id", "flight_code").alias("_aircraft"),
    )


def resolve_flights(requests: DataFrame, flights: DataFrame, keys: DataFrame | None = None) -> DataFrame:
    """Map each request's (flight_number, flight_date) to one stored flight.

    Adds ``matches`` (stored flights with that number and date), and
    ``flight_code`` and ``aircraft_id`` when exactly one matches; ``reason``
    is ``unknown_flight`` for none and ``ambiguous_flight`` for several.
    NULL numbers or dates match nothing. ``keys`` is ``flight_keys(flights)``
    when it has been computed already.
    """
    per_key = flight_keys(flights) if keys is None else keys
    matches = F.coalesce(F.col("_n"), F.lit(0)).cast("bigint")
    return (
        requests.join(per_key, ["flight_number", "flight_date"], "left")
        .withColumn("matches", matches)
        .withColumn("flight_code", F.when(F.col("matches") == 1, F.col("_code")))
        .withColumn("aircraft_id", F.when(F.col("matches") == 1, F.col("_aircraft")))
        .withColumn(
            "reason",
            F.when(F.col("matches") == 0, "unknown_flight").when(F.col("matches") > 1, "ambiguous_flight"),
        )
        .drop("_n", "_code", "_aircraft")
    )


def _pair_struct(cond: Column | None = None) -> Column:
    s = F.struct(*[F.col(c) for c in SEAT_COLUMNS])
    return s if cond is None else F.when(cond, s)


def best_pairs_per_flight(neighbours: DataFrame) -> DataFrame:
    """Per flight, the lowest sliding pair, the lowest pair without two aisle
    seats, and the lowest disjoint pair, each a struct of the seat columns.

    ``min`` over a struct orders by its first field, the first seat id, and
    combines on the map side like any other aggregate.
    """
    pair = F.col("is_pair")
    return neighbours.groupBy("flight_code").agg(
        F.min(_pair_struct(pair)).alias("best_lenient"),
        F.min(_pair_struct(pair & ~F.col("both_aisle"))).alias("best_strict"),
        F.min(_pair_struct(pair & F.col("in_disjoint_two"))).alias("best_disjoint"),
    )


def requested_flights(resolved: DataFrame, flights: DataFrame) -> DataFrame:
    """The stored flights some request resolved to, so the seat fan-out is
    computed only where an answer is needed."""
    wanted = resolved.where(F.col("flight_code").isNotNull()).select("flight_code").distinct()
    return flights.join(wanted, "flight_code", "left_semi")


def first_seat_pair(requests: DataFrame, flights: DataFrame, seats: DataFrame, passengers: DataFrame,
                    bookings: DataFrame, pairing: str = "sliding") -> DataFrame:
    """One row per seat request with the first two vacant side-by-side seats.

    ``pairing='sliding'`` honours the aisle mode and finds the lowest pair.
    ``pairing='disjoint'`` is the two-at-a-time scan: only consecutive twos of
    vacant seats are compared and the mode excludes nothing. Requests do not
    take seats from each other. No single matching flight, or no pair, gives
    four NULL seat columns; ``reason`` tells an unknown or ambiguous flight.
    """
    if pairing not in ("sliding", "disjoint"):
        raise ValueError(f"unknown pairing {pairing!r}")
    resolved = resolve_flights(requests.select("request_id", "flight_number", "flight_date", "query_mode"), flights)
    targets = requested_flights(resolved, flights)
    occupied = occupied_seats(passengers, bookings)
    if pairing == "sliding":
        return answer_seat_requests(resolved, lowest_free_pairs(targets, seats, occupied))
    best = best_pairs_per_flight(seat_neighbours(vacant_seat_lists(targets, seats, occupied)))
    return _answers(resolved, best, F.col("best_disjoint"))


def answer_seat_requests(resolved: DataFrame, best: DataFrame) -> DataFrame:
    """One row per resolved request with its flight's lowest pair that its
    aisle mode accepts; ``best`` is ``lowest_free_pairs`` of (at least) the
    requested flights."""
    chosen = F.when(strict_mode(F.col("query_mode")), F.col("best_strict")).otherwise(F.col("best_lenient"))
    return _answers(resolved, best, chosen)


def _answers(resolved: DataFrame, best: DataFrame, chosen: Column) -> DataFrame:
    return resolved.join(best, "flight_code", "left").select(
        "request_id",
        *[chosen[c].alias(c) for c in SEAT_COLUMNS],
        "reason",
    )


def mode_filtered_seat_pairs(requests: DataFrame, flights: DataFrame, seats: DataFrame, passengers: DataFrame,
                             bookings: DataFrame) -> DataFrame:
    """Every vacant side-by-side pair each request's aisle mode accepts, for
    requests that match exactly one stored flight."""
    resolved = resolve_flights(requests, flights).where(F.col("matches") == 1)
    targets = requested_flights(resolved, flights)
    pairs = free_pairs(targets, seats, occupied_seats(passengers, bookings))
    joined = resolved.select("request_id", "flight_code", "query_mode").join(pairs, "flight_code")
    return apply_aisle_mode(joined, F.col("query_mode")).select("request_id", "first_seat", "second_seat")


def seat_pair_counts_per_flight(flights: DataFrame, seats: DataFrame, occupied: DataFrame) -> DataFrame:
    """Per stored flight: vacant seats, all pairs, and pairs without two
    aisle seats; 0 for flights without seats.

    Each count is the aircraft's total less what the flight's held seats
    take away, so no flight's seat list is ever built.
    """
    pairs = fleet_pairs(seats)
    per_aircraft = broadcast_if_small(
        seats.groupBy("aircraft_id").agg(F.count(F.lit(1)).alias("_seats")).join(
            pairs.groupBy("aircraft_id").agg(
                F.count(F.lit(1)).alias("_pairs"), F.count("strict_rank").alias("_strict_pairs")
            ),
            "aircraft_id",
            "left",
        ),
        source=seats,
    )
    held = held_on_own_aircraft(flights, seats, occupied)
    taken = held.groupBy("flight_code").agg(F.count(F.lit(1)).alias("_held"))
    broken = broken_pairs(held, pairs, seats).groupBy("flight_code").agg(
        F.count(F.lit(1)).alias("_broken"), F.count(F.when(~F.col("both_aisle"), 1)).alias("_broken_strict")
    )
    out = (
        flights.select("flight_code", "aircraft_id")
        .join(per_aircraft, "aircraft_id", "left")
        .join(taken, "flight_code", "left")
        .join(broken, "flight_code", "left")
    )

    def left(total: str, used: str) -> Column:
        return (F.coalesce(F.col(total), F.lit(0)) - F.coalesce(F.col(used), F.lit(0))).cast("bigint")

    return out.select(
        "flight_code",
        left("_seats", "_held").alias("vacant"),
        left("_pairs", "_broken").alias("pairs_mode0"),
        left("_strict_pairs", "_broken_strict").alias("pairs_mode1"),
    )


def passengers_on_flights(passengers: DataFrame, bookings: DataFrame) -> DataFrame:
    """Passenger rows whose booking is stored, with the booking's flight."""
    return passengers.join(bookings.select("booking_number", "flight_code"), "booking_number")


def booked_flights(bookings: DataFrame, flights: DataFrame, *columns: str) -> DataFrame:
    """Each booking of a stored flight: booking_number, flight_code, aircraft_id and more ``columns`` of
    the flight. Passengers joined to this are shuffled once, not once for each table."""
    return bookings.select("booking_number", "flight_code").join(flights.select("flight_code", "aircraft_id", *columns), "flight_code")


def different_rows(passengers: DataFrame) -> DataFrame:
    """The different passenger rows with a booking number. Those of a booking are
    brought together first, so joins and counts by booking need no other shuffle."""
    columns = ["booking_number", *(c for c in passengers.columns if c != "booking_number")]
    # Copies are found by sorting, which takes less memory than a table of all rows, and
    # later steps by booking use the same order.
    copy = F.row_number().over(Window.partitionBy(*columns).orderBy("booking_number"))
    return passengers.where(F.col("booking_number").isNotNull()).repartition("booking_number").withColumn("_copy", copy).where(
        F.col("_copy") == 1).drop("_copy")


def flight_occupancy(flights: DataFrame, seats: DataFrame, passengers: DataFrame, bookings: DataFrame) -> DataFrame:
    """Per stored flight: seats of its aircraft, occupied and vacant seats,
    passenger rows and the load factor occupied / seats (NULL without seats)."""
    seat_map = broadcast_if_small(seats.select("seat_id", F.col("aircraft_id").alias("_seat_aircraft")),
                                  source=seats)
    capacity = broadcast_if_small(seats.groupBy("aircraft_id").agg(F.count(F.lit(1)).alias("seats")),
                                  source=seats)
    # One row per flight and seat, so passengers are read and joined once for both counts.
    per_seat = passengers.select("booking_number", "seat_id").join(booked_flights(bookings, flights), "booking_number").groupBy(
        "flight_code", "aircraft_id", "seat_id").agg(F.count(F.lit(1)).alias("_rows"))
    per_flight = per_seat.join(seat_map, "seat_id", "left").groupBy("flight_code").agg(
        F.sum("_rows").alias("passengers"), F.count(F.when(F.col("_seat_aircraft") == F.col("aircraft_id"), 1)).alias("occupied"))
    out = (
        flights.select("flight_code", "aircraft_id")
        .join(capacity, "aircraft_id", "left")
        .join(per_flight, "flight_code", "left")
    )
    seats_n = F.coalesce(F.col("seats"), F.lit(0)).cast("bigint")
    occ = F.coalesce(F.col("occupied"), F.lit(0)).cast("bigint")
    return out.select(
        "flight_code",
        seats_n.alias("seats"),
        occ.alias("occupied"),
        (seats_n - occ).alias("vacant"),
        F.coalesce(F.col("passengers"), F.lit(0)).cast("bigint").alias("passengers"),
        F.when(seats_n > 0, occ / seats_n).alias("load_factor"),
    )
