WITH RECURSIVE legs AS (
  SELECT min(upper(originating_airport)) AS o, min(upper(destination_airport)) AS d
  FROM flight_schedules GROUP BY flight_number
  HAVING count(DISTINCT (upper(originating_airport), upper(destination_airport))) = 1
     AND NOT bool_or(originating_airport IS NULL OR destination_airport IS NULL)),
paths(origin, destination, n) AS (
  SELECT DISTINCT o, d, 1 FROM legs
  UNION
  SELECT p.origin, l.d, p.n + 1 FROM paths p JOIN legs l ON l.o = p.destination WHERE p.n < 3)
SELECT origin, destination, CAST(min(n) AS INTEGER) AS min_legs FROM paths WHERE origin <> destination
GROUP BY origin, destination
