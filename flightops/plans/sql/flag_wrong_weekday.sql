SELECT c.row_id,
       coalesce(
         EXISTS (SELECT 1 FROM schedule_weekdays w WHERE w.flight_number = c.flight_number AND w.weekday IS NOT NULL)
         AND NOT EXISTS (SELECT 1 FROM schedule_weekdays w WHERE w.flight_number = c.flight_number
                         AND w.weekday = isodow(c.flight_date))
         AND c.flight_date IS NOT NULL, false) AS wrong_weekday
FROM flight_candidates c
