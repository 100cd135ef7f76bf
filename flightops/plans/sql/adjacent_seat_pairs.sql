WITH vac AS (
  SELECT f.flight_code, s.seat_id, s.seat_row, s.seat_placement
  FROM flights f JOIN aircraft_seats s ON s.aircraft_id = f.aircraft_id
  WHERE NOT EXISTS (
    SELECT 1 FROM passengers p JOIN bookings b ON b.booking_number = p.booking_number
    WHERE b.flight_code = f.flight_code AND p.seat_id = s.seat_id))
SELECT a.flight_code, a.seat_id AS first_seat, b.seat_id AS second_seat,
       a.seat_placement AS first_seat_placement, b.seat_placement AS second_seat_placement,
       coalesce(lower(a.seat_placement) = 'a' AND lower(b.seat_placement) = 'a', false) AS both_aisle
FROM vac a JOIN vac b ON b.flight_code = a.flight_code AND b.seat_id = a.seat_id + 1 AND b.seat_row = a.seat_row
