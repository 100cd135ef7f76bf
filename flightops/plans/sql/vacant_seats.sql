SELECT f.flight_code, s.seat_id, s.seat_row, s.seat_placement
FROM flights f JOIN aircraft_seats s ON s.aircraft_id = f.aircraft_id
WHERE NOT EXISTS (
  SELECT 1 FROM passengers p JOIN bookings b ON b.booking_number = p.booking_number
  WHERE b.flight_code = f.flight_code AND p.seat_id = s.seat_id)
