"""Sequential seat allocation: requests for the same flight served one after
another in request_id order, each taking the lowest side-by-side pair still
free, so no two requests receive the same seat.

The greedy order within a flight is inherently sequential, so each flight's
contending requests and candidate pairs are co-grouped and allocated by a
small Python function on Arrow batches. Both sides of a group are bounded:

* Requests: every success takes two seats, and once a request of a mode finds
  nothing, no later request of that mode can, because seats are only ever
  taken. So at most ``vacant // 2 + 1`` requests of each aisle mode can
  matter; later ones are answered NULL without entering the group, and a
  flight that draws a large share of all requests still forms a small group.
  The per-flight rank is a window whose limit Spark applies before the
  shuffle.
* Pairs: a held seat breaks at most two of the aircraft's side-by-side pairs
  and a granted pair makes at most three unavailable. With b broken pairs and
  k contending requests, every answer lies among the aircraft's first
  b + 3k + 1 pairs of either ranking, and only the free ones among those are
  sent. The work grows with the held seats and the requests, not with the
  seat maps.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from flightops.operators.integrity import broadcast_if_small
from flightops.operators.seating import (
    broken_pairs,
    fleet_pairs,
    free_pairs,
    free_pairs_within,
    held_on_own_aircraft,
    occupied_seats,
    pair_budgets,
    requested_flights,
    resolve_flights,
    strict_mode,
)

ALLOCATION_SCHEMA = "request_id long, first_seat long, second_seat long"


def allocate(request_ids: list, stricts: list, first_seats: list, second_seats: list, both_aisle: list) -> list:
    """Greedy allocation on one flight: (request_id, first_seat, second_seat)
    per request in request_id order, NULL seats when nothing qualifies.

    The free candidate pairs are given as parallel lists, in any order and
    possibly repeated; a strict request skips pairs of two aisle seats.
    """
    pairs = sorted(set(zip(first_seats, second_seats, both_aisle)))
    taken: set = set()
    out = []
    for request_id, strict in sorted(zip(request_ids, stricts)):
        pick = next(((a, b) for a, b, aisle in pairs if a not in taken and b not in taken and not (strict and aisle)),
                    None)
        if pick is None:
            out.append((request_id, None, None))
        else:
            taken.update(pick)
            out.append((request_id, *pick))
    return out


def allocate_flight(requests: pd.DataFrame, pairs: pd.DataFrame) -> pd.DataFrame:
    """``allocate`` on pandas frames: requests (request_id, strict) and free
    pairs (first_seat, second_seat, both_aisle)."""
    picks = allocate(requests["request_id"].tolist(), requests["strict"].tolist(), pairs["first_seat"].tolist(),
                     pairs["second_seat"].tolist(), pairs["both_aisle"].tolist())
    return pd.DataFrame(picks, columns=["request_id", "first_seat", "second_seat"]).astype(
        {"first_seat": "Int64", "second_seat": "Int64"}
    )


def _allocate_group(requests: pa.Table, pairs: pa.Table) -> pa.Table:
    """Arrow in and out, so a flight costs no pandas frames on the way."""
    picks = allocate(
        requests.column("request_id").to_pylist(), requests.column("strict").to_pylist(),
        pairs.column("first_seat").to_pylist(), pairs.column("second_seat").to_pylist(),
        pairs.column("both_aisle").to_pylist(),
    )
    ids, firsts, seconds = zip(*picks) if picks else ((), (), ())
    return pa.table({"request_id": pa.array(ids, pa.int64()), "first_seat": pa.array(firsts, pa.int64()),
                     "second_seat": pa.array(seconds, pa.int64())})


def sequential_pair_allocation(requests: DataFrame, flights: DataFrame, seats: DataFrame, passengers: DataFrame,
                               bookings: DataFrame) -> DataFrame:
    """One row per request: its flight when exactly one matches, and the pair
    it is given when served in request_id order, or NULL seats."""
    resolved = resolve_flights(requests.select("request_id", "flight_number", "flight_date", "query_mode"), flights)
    single = resolved.where(F.col("matches") == 1).select(
        "request_id", "flight_code", strict_mode(F.col("query_mode")).alias("strict")
    )
    targets = requested_flights(resolved, flights)
    pairs = fleet_pairs(seats)
    held = held_on_own_aircraft(targets, seats, occupied_seats(passengers, bookings))
    broken = broken_pairs(held, pairs, seats)
    capacity = broadcast_if_small(seats.groupBy("aircraft_id").agg(F.count(F.lit(1)).alias("_seats")),
                                  source=seats)
    vacancy = (
        targets.select("flight_code", "aircraft_id").join(capacity, "aircraft_id")
        .join(held.groupBy("flight_code").agg(F.count(F.lit(1)).alias("_held")), "flight_code", "left")
        .select("flight_code", (F.col("_seats") - F.coalesce(F.col("_held"), F.lit(0))).alias("_vacant"))
    )
    # the largest aircraft of the fixed fleet bounds every flight's vacancy
    widest = seats.groupBy("aircraft_id").agg(F.count(F.lit(1)).alias("_n")).agg(F.max("_n")).first()[0] or 0
    per_mode = Window.partitionBy("flight_code", "strict").orderBy("request_id")
    contenders = (
        single.withColumn("_rank", F.row_number().over(per_mode))
        .where(F.col("_rank") <= widest // 2 + 1)
        .join(vacancy, "flight_code")
        .where(F.col("_rank") <= F.floor(F.col("_vacant") / 2) + 1)
        .select("flight_code", "request_id", "strict")
    )
    budgets = pair_budgets(targets, broken).join(
        contenders.groupBy("flight_code").agg(F.count(F.lit(1)).alias("_k")), "flight_code"
    ).select(
        "flight_code", "aircraft_id",
        (F.col("broken") + 3 * F.col("_k") + 1).alias("lenient_upto"),
        (F.col("broken_strict") + 3 * F.col("_k") + 1).alias("strict_upto"),
    )
    candidates = free_pairs_within(budgets, pairs, broken, seats).select(
        "flight_code", "first_seat", "second_seat", "both_aisle"
    ).distinct()
    allocated = (
        contenders.groupBy("flight_code")
        .cogroup(candidates.groupBy("flight_code"))
        .applyInArrow(_allocate_group, ALLOCATION_SCHEMA)
    )
    return resolved.select("request_id", "flight_code").join(allocated, "request_id", "left").select(
        "request_id", "flight_code", "first_seat", "second_seat"
    )


def free_pair_lists(flights: DataFrame, seats: DataFrame, occupied: DataFrame) -> DataFrame:
    """Per flight with free side-by-side pairs their first seats, ``pairs``, and
    those of them that are not two aisle seats, ``strict_pairs``, lowest first."""
    first = F.col("first_seat")
    return free_pairs(flights, seats, occupied).groupBy("flight_code").agg(
        F.sort_array(F.collect_list(first)).alias("pairs"), F.sort_array(F.collect_list(F.when(~F.col("both_aisle"), first))).alias("strict_pairs"))


def serve_arrivals(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Give one flight's requests free pairs in the order they arrive. The state
    is the seats given so far, so a flight needs no more memory than its seats."""
    taken = set(state.get[0]) if state.exists else set()
    left = None
    for requests in batches:
        if left is None:
            # Seats are never given back, so a pair passed over once need not be seen again.
            left = {strict: iter(() if requests[c].iloc[0] is None else requests[c].iloc[0]) for strict, c in ((False, "pairs"), (True, "strict_pairs"))}
        firsts = []
        for strict in requests["strict"]:
            first = next((int(seat) for seat in left[strict] if seat not in taken and seat + 1 not in taken), None)
            if first is not None:
                taken.update((first, first + 1))
            firsts.append(first)
        first_seats = pd.Series(firsts, dtype="Int64")
        yield pd.DataFrame({"request_id": requests["request_id"].to_numpy(), "flight_code": pd.Series([key[0]] * len(firsts), dtype="Int64"),
                            "first_seat": first_seats, "second_seat": first_seats + 1})
    if taken:
        state.update((sorted(taken),))


def allocate_arrivals(requests: DataFrame, flights: DataFrame, keys: DataFrame, free: DataFrame) -> DataFrame:
    """Answer a stream of seat requests, each with a pair that its mode accepts
    and nobody was given before: request_id, flight_code, first_seat and
    second_seat, NULL seats once no such pair is left.

    ``keys`` is ``flight_keys(flights)`` and ``free`` is ``free_pair_lists``, both fixed.
    Requests without a flight or free pairs need no state and are spread over all tasks.
    """
    resolved = resolve_flights(requests.select("request_id", "flight_number", "flight_date", "query_mode"), flights, keys)
    asked = resolved.join(free, "flight_code", "left").select(
        "request_id", "flight_code", strict_mode(F.col("query_mode")).alias("strict"), "pairs", "strict_pairs",
        F.when(F.col("pairs").isNull(), F.pmod(F.xxhash64("request_id"), F.lit(1000))).alias("_spread"))
    return asked.groupBy("flight_code", "_spread").applyInPandasWithState(
        serve_arrivals, "request_id long, flight_code long, first_seat long, second_seat long", "taken array<long>", "append", GroupStateTimeout.NoTimeout)
