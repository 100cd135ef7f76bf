SELECT * FROM (
  SELECT row_number() OVER (ORDER BY n DESC, flight_code)::INTEGER AS rank, flight_code, n AS passengers
  FROM (SELECT f.flight_code, count(*) AS n FROM flights f JOIN bookings b ON b.flight_code = f.flight_code
        JOIN passengers p ON p.booking_number = b.booking_number GROUP BY f.flight_code))
WHERE rank <= 20
