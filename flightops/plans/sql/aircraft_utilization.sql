WITH t AS (
  SELECT aircraft_id, date_trunc('month', flight_date)::DATE AS month, trim(flight_time) AS v FROM flights
  WHERE aircraft_id IS NOT NULL AND flight_date IS NOT NULL),
p AS (
  SELECT *, CASE WHEN regexp_full_match(v, '[0-9]{1,2}:[0-5][0-9](:00)?')
                      AND CAST(split_part(v, ':', 1) AS INTEGER) <= 23
                 THEN CAST(split_part(v, ':', 1) AS INTEGER) * 60 + CAST(split_part(v, ':', 2) AS INTEGER) END AS m
  FROM t)
SELECT aircraft_id, month, count(*) AS flights, coalesce(sum(m), 0)::BIGINT AS minutes,
       count(*) FILTER (WHERE m IS NULL) AS unparsed
FROM p GROUP BY aircraft_id, month
