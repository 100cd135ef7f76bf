WITH seats AS (SELECT aircraft_id, count(*) AS n FROM aircraft_seats GROUP BY aircraft_id),
held AS (
  SELECT DISTINCT b.flight_code, p.seat_id FROM passengers p JOIN bookings b ON b.booking_number = p.booking_number
  WHERE p.seat_id IS NOT NULL),
occ AS (
  SELECT f.flight_code, count(*) AS n FROM flights f
  JOIN held h ON h.flight_code = f.flight_code
  JOIN aircraft_seats s ON s.seat_id = h.seat_id AND s.aircraft_id = f.aircraft_id
  GROUP BY f.flight_code),
pax AS (
  SELECT b.flight_code, count(*) AS n FROM passengers p JOIN bookings b ON b.booking_number = p.booking_number
  GROUP BY b.flight_code)
SELECT f.flight_code, coalesce(s.n, 0) AS seats, coalesce(o.n, 0) AS occupied,
       coalesce(s.n, 0) - coalesce(o.n, 0) AS vacant, coalesce(x.n, 0) AS passengers,
       CASE WHEN coalesce(s.n, 0) > 0 THEN coalesce(o.n, 0) / s.n END AS load_factor
FROM flights f LEFT JOIN seats s ON s.aircraft_id = f.aircraft_id
LEFT JOIN occ o ON o.flight_code = f.flight_code LEFT JOIN pax x ON x.flight_code = f.flight_code
