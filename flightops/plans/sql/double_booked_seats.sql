SELECT flight_code, seat_id, count(*) AS holders FROM (
  SELECT DISTINCT b.flight_code, p.seat_id, p.booking_number, p.person_name, p.person_id
  FROM passengers p JOIN bookings b ON b.booking_number = p.booking_number
  WHERE p.seat_id IS NOT NULL AND b.flight_code IS NOT NULL)
GROUP BY flight_code, seat_id HAVING count(*) >= 2
