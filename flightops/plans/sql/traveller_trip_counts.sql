SELECT p.person_id, count(*) AS rows, count(DISTINCT p.booking_number) AS bookings,
       count(DISTINCT b.flight_code) AS flights, count(DISTINCT p.person_name) AS names
FROM passengers p LEFT JOIN bookings b ON b.booking_number = p.booking_number
WHERE p.person_id IS NOT NULL GROUP BY p.person_id
