SELECT p.person_name, p.person_id, p.seat_id, p.price_id, p.booking_number, f.flight_code, f.aircraft_id
FROM passengers p JOIN bookings b ON b.booking_number = p.booking_number
JOIN flights f ON f.flight_code = b.flight_code
WHERE p.seat_id IS NOT NULL AND f.aircraft_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM aircraft_seats s WHERE s.seat_id = p.seat_id AND s.aircraft_id = f.aircraft_id)
