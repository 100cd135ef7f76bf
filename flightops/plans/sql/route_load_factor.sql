WITH route AS (
  SELECT flight_number, min(upper(originating_airport)) AS o, min(upper(destination_airport)) AS d
  FROM flight_schedules GROUP BY flight_number
  HAVING count(DISTINCT (upper(originating_airport), upper(destination_airport))) = 1
     AND NOT bool_or(originating_airport IS NULL OR destination_airport IS NULL)),
pax AS (
  SELECT b.flight_code, count(*) AS n FROM passengers p JOIN bookings b ON b.booking_number = p.booking_number
  GROUP BY b.flight_code)
, seats AS (SELECT aircraft_id, count(*) AS n FROM aircraft_seats GROUP BY aircraft_id),
held AS (
  SELECT DISTINCT b.flight_code, p.seat_id FROM passengers p JOIN bookings b ON b.booking_number = p.booking_number
  WHERE p.seat_id IS NOT NULL),
occ AS (
  SELECT f.flight_code, count(*) AS n FROM flights f JOIN held h ON h.flight_code = f.flight_code
  JOIN aircraft_seats s ON s.seat_id = h.seat_id AND s.aircraft_id = f.aircraft_id GROUP BY f.flight_code),
agg AS (
  SELECT r.o AS originating_airport, r.d AS destination_airport, date_trunc('month', f.flight_date)::DATE AS month,
         coalesce(sum(s.n), 0)::BIGINT AS seats, coalesce(sum(o.n), 0)::BIGINT AS occupied
  FROM flights f JOIN route r USING (flight_number) LEFT JOIN seats s ON s.aircraft_id = f.aircraft_id
  LEFT JOIN occ o ON o.flight_code = f.flight_code
  WHERE f.flight_date IS NOT NULL GROUP BY 1, 2, 3)
SELECT *, CASE WHEN seats > 0 THEN occupied / seats END AS load_factor FROM agg
