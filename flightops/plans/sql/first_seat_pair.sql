WITH vac AS (
  SELECT f.flight_code, s.seat_id, s.seat_row, s.seat_placement
  FROM flights f JOIN aircraft_seats s ON s.aircraft_id = f.aircraft_id
  WHERE NOT EXISTS (
    SELECT 1 FROM passengers p JOIN bookings b ON b.booking_number = p.booking_number
    WHERE b.flight_code = f.flight_code AND p.seat_id = s.seat_id)),
pairs AS (
  SELECT a.flight_code, a.seat_id AS first_seat, a.seat_placement AS fp, b.seat_id AS second_seat,
         b.seat_placement AS sp,
         coalesce(lower(a.seat_placement) = 'a' AND lower(b.seat_placement) = 'a', false) AS both_aisle
  FROM vac a JOIN vac b ON b.flight_code = a.flight_code AND b.seat_id = a.seat_id + 1 AND b.seat_row = a.seat_row),
res AS (
  SELECT r.request_id, any_value(r.query_mode) AS query_mode, count(f.flight_code) AS n, min(f.flight_code) AS code
  FROM seat_requests r
  LEFT JOIN flights f ON f.flight_number = r.flight_number AND f.flight_date = r.flight_date
  GROUP BY r.request_id),
choice AS (
  SELECT res.request_id, p.first_seat, p.fp, p.second_seat, p.sp,
         row_number() OVER (PARTITION BY res.request_id ORDER BY p.first_seat) AS rn
  FROM res JOIN pairs p ON p.flight_code = res.code
  WHERE res.n = 1 AND NOT ((res.query_mode IS NULL OR res.query_mode = 1) AND p.both_aisle))
SELECT res.request_id, c.first_seat, c.fp AS first_seat_placement, c.second_seat, c.sp AS second_seat_placement,
       CASE WHEN res.n = 0 THEN 'unknown_flight' WHEN res.n > 1 THEN 'ambiguous_flight' END AS reason
FROM res LEFT JOIN choice c ON c.request_id = res.request_id AND c.rn = 1
