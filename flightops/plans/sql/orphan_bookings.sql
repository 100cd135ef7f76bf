SELECT booking_number, flight_code FROM bookings b
WHERE b.flight_code IS NULL OR NOT EXISTS (SELECT 1 FROM flights f WHERE f.flight_code = b.flight_code)
