WITH route AS (
  SELECT flight_number, min(upper(originating_airport)) AS o, min(upper(destination_airport)) AS d
  FROM flight_schedules GROUP BY flight_number
  HAVING count(DISTINCT (upper(originating_airport), upper(destination_airport))) = 1
     AND NOT bool_or(originating_airport IS NULL OR destination_airport IS NULL)),
pax AS (
  SELECT b.flight_code, count(*) AS n FROM passengers p JOIN bookings b ON b.booking_number = p.booking_number
  GROUP BY b.flight_code)
SELECT r.o AS originating_airport, r.d AS destination_airport, date_trunc('month', f.flight_date)::DATE AS month,
       count(*) AS flights, coalesce(sum(x.n), 0)::BIGINT AS passengers
FROM flights f JOIN route r USING (flight_number) LEFT JOIN pax x ON x.flight_code = f.flight_code
WHERE f.flight_date IS NOT NULL GROUP BY 1, 2, 3
