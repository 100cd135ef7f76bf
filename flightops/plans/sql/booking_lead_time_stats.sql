SELECT f.flight_number, count(*) AS bookings,
       avg(epoch_us(CAST(f.flight_date AS TIMESTAMP)) - epoch_us(b.time_of_booking)) / 86400e6 AS lead_avg,
       min(epoch_us(CAST(f.flight_date AS TIMESTAMP)) - epoch_us(b.time_of_booking)) / 86400e6 AS lead_min,
       max(epoch_us(CAST(f.flight_date AS TIMESTAMP)) - epoch_us(b.time_of_booking)) / 86400e6 AS lead_max
FROM bookings b JOIN flights f ON f.flight_code = b.flight_code
WHERE b.time_of_booking IS NOT NULL AND f.flight_date IS NOT NULL GROUP BY f.flight_number
