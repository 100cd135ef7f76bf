SELECT f.flight_code, f.flight_number, f.flight_date, isodow(f.flight_date) AS weekday
FROM flights f
WHERE f.flight_date IS NOT NULL
  AND EXISTS (SELECT 1 FROM schedule_weekdays w WHERE w.flight_number = f.flight_number AND w.weekday IS NOT NULL)
  AND NOT EXISTS (SELECT 1 FROM schedule_weekdays w WHERE w.flight_number = f.flight_number
                  AND w.weekday = isodow(f.flight_date))
