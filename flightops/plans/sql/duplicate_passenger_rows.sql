SELECT person_name, person_id, seat_id, price_id, booking_number, count(*) AS copies
FROM passengers GROUP BY ALL HAVING count(*) >= 2
