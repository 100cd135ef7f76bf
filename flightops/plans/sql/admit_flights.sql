WITH checked AS (
  SELECT c.row_id, c.flight_date,
         CASE
           WHEN CAST(c.flight_date AS TIMESTAMP) < TIMESTAMP '2017-07-01 00:00:00' THEN 'past_date'
           WHEN c.flight_date IS NOT NULL
                AND EXISTS (SELECT 1 FROM schedule_weekdays w WHERE w.flight_number = c.flight_number
                            AND w.weekday IS NOT NULL)
                AND NOT EXISTS (SELECT 1 FROM schedule_weekdays w WHERE w.flight_number = c.flight_number
                                AND w.weekday = isodow(c.flight_date)) THEN 'wrong_weekday'
         END AS reject_reason
  FROM flight_candidates c)
SELECT row_id,
       CASE WHEN reject_reason IS NULL THEN 'admitted' ELSE 'rejected' END AS status,
       reject_reason,
       CASE reject_reason
         WHEN 'past_date' THEN 'Cannot register flight with past date ' || strftime(flight_date, '%Y-%m-%d')
         WHEN 'wrong_weekday' THEN 'Cannot register flight with incorrect weekday ' || strftime(flight_date, '%Y-%m-%d')
       END AS message,
       CASE WHEN reject_reason IS NULL THEN
         (SELECT coalesce(max(flight_code), 0) FROM flights)
         + row_number() OVER (PARTITION BY reject_reason IS NULL ORDER BY row_id) END AS flight_code
FROM checked
