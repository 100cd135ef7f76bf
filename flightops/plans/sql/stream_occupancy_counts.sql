WITH held AS (
  SELECT DISTINCT b.flight_code, p.seat_id FROM passengers p JOIN bookings b ON b.booking_number = p.booking_number
  WHERE p.seat_id IS NOT NULL)
SELECT f.flight_code,
       (SELECT count(*) FROM passengers p JOIN bookings b ON b.booking_number = p.booking_number
        WHERE b.flight_code = f.flight_code) AS passengers,
       (SELECT count(*) FROM held h JOIN aircraft_seats s ON s.seat_id = h.seat_id
        WHERE h.flight_code = f.flight_code AND s.aircraft_id = f.aircraft_id) AS occupied
FROM flights f
WHERE EXISTS (SELECT 1 FROM passengers p JOIN bookings b ON b.booking_number = p.booking_number
              WHERE b.flight_code = f.flight_code)
