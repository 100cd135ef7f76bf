WITH keys AS (
  SELECT flight_number, isodow(flight_date) AS weekday FROM flights WHERE flight_date IS NOT NULL
  UNION
  SELECT flight_number, weekday FROM schedule_weekdays WHERE weekday IS NOT NULL)
SELECT k.flight_number, k.weekday,
       (SELECT count(*) FROM flights f WHERE f.flight_number IS NOT DISTINCT FROM k.flight_number
          AND isodow(f.flight_date) = k.weekday) AS flights,
       EXISTS (SELECT 1 FROM schedule_weekdays w WHERE w.flight_number = k.flight_number
               AND w.weekday = k.weekday) AS scheduled
FROM keys k
