SELECT CAST(time_of_booking AS DATE) AS booking_date, count(*) AS bookings, count(DISTINCT flight_code) AS flights
FROM bookings WHERE time_of_booking IS NOT NULL GROUP BY 1
