SELECT lower(trim(cardholders_name)) AS cardholder, count(*) AS bookings, count(DISTINCT flight_code) AS flights,
       min(time_of_booking) AS first_booked, max(time_of_booking) AS last_booked
FROM bookings WHERE cardholders_name IS NOT NULL GROUP BY 1
