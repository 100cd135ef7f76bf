WITH t AS (SELECT flight_code, trim(flight_time) AS v FROM flights),
p AS (
  SELECT flight_code,
         CASE WHEN regexp_full_match(v, '[0-9]{1,2}:[0-5][0-9](:00)?')
                   AND CAST(split_part(v, ':', 1) AS INTEGER) <= 23
              THEN CAST(split_part(v, ':', 1) AS INTEGER) * 60 + CAST(split_part(v, ':', 2) AS INTEGER) END AS minutes
  FROM t)
SELECT flight_code, minutes, minutes IS NOT NULL AS valid FROM p
