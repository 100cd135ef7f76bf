"""Audit, report, graph and planning jobs over a folder of stored tables."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightops.operators import allocation, audits, network, planning, reports, staff
from flightops.sources import read_table

# Cut-off separating history from future flights in the forecast.
DEFAULT_FORECAST_AS_OF = "2017-07-01 00:00:00"


def _t(spark: SparkSession, root: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, root, n) for n in names]


def integrity_audit(spark: SparkSession, root: str) -> DataFrame:
    # No rule counts its rows, but reading them fails if a column has another type than declared.
    read_table(spark, root, "employees").write.format("noop").mode("overwrite").save()
    return audits.integrity_audit(*_t(spark, root, "flights", "flight_schedules", "schedule_weekdays",
                                      "aircraft_seats", "bookings", "passengers"))


def orphan_bookings(spark: SparkSession, root: str) -> DataFrame:
    return audits.orphan_bookings(*_t(spark, root, "bookings", "flights"))


def orphan_passengers(spark: SparkSession, root: str) -> DataFrame:
    return audits.orphan_passengers(*_t(spark, root, "passengers", "bookings"))


def double_booked_seats(spark: SparkSession, root: str) -> DataFrame:
    return audits.double_booked_seats(*_t(spark, root, "passengers", "bookings"))


def seats_off_aircraft(spark: SparkSession, root: str) -> DataFrame:
    return audits.seats_off_aircraft(*_t(spark, root, "passengers", "bookings", "flights", "aircraft_seats"))


def duplicate_booking_keys(spark: SparkSession, root: str) -> DataFrame:
    return audits.duplicate_booking_keys(*_t(spark, root, "bookings"))


def duplicate_passenger_rows(spark: SparkSession, root: str) -> DataFrame:
    return audits.duplicate_passenger_rows(*_t(spark, root, "passengers"))


def daily_booking_counts(spark: SparkSession, root: str) -> DataFrame:
    return reports.daily_booking_counts(*_t(spark, root, "bookings"))


def card_issuer_share(spark: SparkSession, root: str) -> DataFrame:
    return reports.card_issuer_share(*_t(spark, root, "bookings"))


def cardholder_booking_history(spark: SparkSession, root: str) -> DataFrame:
    return reports.cardholder_booking_history(*_t(spark, root, "bookings"))


def traveller_trip_counts(spark: SparkSession, root: str) -> DataFrame:
    return reports.traveller_trip_counts(*_t(spark, root, "passengers", "bookings"))


def aircraft_utilization(spark: SparkSession, root: str) -> DataFrame:
    return reports.aircraft_utilization(*_t(spark, root, "flights"))


def passengers_per_route_month(spark: SparkSession, root: str) -> DataFrame:
    return reports.passengers_per_route_month(*_t(spark, root, "flights", "flight_schedules", "bookings",
                                                  "passengers"))


def route_load_factor(spark: SparkSession, root: str) -> DataFrame:
    return reports.route_load_factor(*_t(spark, root, "flights", "flight_schedules", "aircraft_seats", "bookings",
                                         "passengers"))


def top_routes_by_passengers(spark: SparkSession, root: str) -> DataFrame:
    return reports.top_routes_by_passengers(*_t(spark, root, "flights", "flight_schedules", "bookings",
                                                "passengers"))


def busiest_flights_top_k(spark: SparkSession, root: str) -> DataFrame:
    return reports.busiest_flights_top_k(*_t(spark, root, "flights", "bookings", "passengers"))


def booking_lead_time_stats(spark: SparkSession, root: str) -> DataFrame:
    return reports.booking_lead_time_stats(*_t(spark, root, "bookings", "flights"))


def approx_lead_time_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return reports.approx_lead_time_quantiles(*_t(spark, root, "bookings", "flights"))


def approx_distinct_travellers_per_route(spark: SparkSession, root: str) -> DataFrame:
    return reports.approx_distinct_travellers_per_route(*_t(spark, root, "passengers", "bookings", "flights",
                                                            "flight_schedules"))


def approx_top_travellers(spark: SparkSession, root: str) -> DataFrame:
    return reports.frequent_travellers(*_t(spark, root, "passengers"))


def passenger_list_per_flight(spark: SparkSession, root: str) -> DataFrame:
    return reports.passenger_list_per_flight(*_t(spark, root, "flights", "bookings", "passengers",
                                                 "aircraft_seats"))


def render_manifests(spark: SparkSession, root: str) -> DataFrame:
    return reports.render_manifests(*_t(spark, root, "bookings", "passengers"))


def reachable_destinations(spark: SparkSession, root: str) -> DataFrame:
    return network.reachable_destinations(*_t(spark, root, "flight_schedules"))


def travel_party_components(spark: SparkSession, root: str) -> DataFrame:
    return network.travel_party_components(*_t(spark, root, "passengers"))


def sequential_pair_allocation(spark: SparkSession, root: str) -> DataFrame:
    return allocation.sequential_pair_allocation(*_t(spark, root, "seat_requests", "flights", "aircraft_seats",
                                                     "passengers", "bookings"))


def forecast_bookings_per_flight(spark: SparkSession, root: str,
                                 as_of: str | datetime = DEFAULT_FORECAST_AS_OF) -> DataFrame:
    return planning.forecast_bookings_per_flight(*_t(spark, root, "bookings", "flights", "schedule_weekdays"), as_of)


def crew_overlap_check(spark: SparkSession, root: str) -> DataFrame:
    flights, employees, requests, departures = _t(spark, root, "flights", "employees", "crew_requests", "flight_departures")
    return planning.crew_overlaps(staff.accepted_crews(requests, flights, employees), flights, departures)


def arrival_before_departure_check(spark: SparkSession, root: str) -> DataFrame:
    return planning.arrival_before_departure(*_t(spark, root, "flight_candidates", "candidate_departures", "flights",
                                                 "flight_departures"))
