SELECT f.flight_code, f.flight_date, f.flight_number, p.booking_number, p.person_name, p.person_id, p.seat_id,
       s.seat_row, s.seat_placement
FROM passengers p JOIN bookings b ON b.booking_number = p.booking_number
JOIN flights f ON f.flight_code = b.flight_code
LEFT JOIN aircraft_seats s ON s.seat_id = p.seat_id AND s.aircraft_id = f.aircraft_id
