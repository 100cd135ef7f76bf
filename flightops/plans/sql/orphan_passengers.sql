SELECT person_name, person_id, seat_id, price_id, booking_number FROM passengers p
WHERE p.booking_number IS NULL OR NOT EXISTS (SELECT 1 FROM bookings b WHERE b.booking_number = p.booking_number)
