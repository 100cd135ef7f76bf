SELECT b.flight_code, p.seat_id, count(*) AS holders
FROM passengers p JOIN bookings b ON b.booking_number = p.booking_number
WHERE p.seat_id IS NOT NULL AND b.flight_code IS NOT NULL
GROUP BY b.flight_code, p.seat_id
