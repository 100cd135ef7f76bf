WITH route AS (
  SELECT flight_number,
         count(DISTINCT (upper(originating_airport), upper(destination_airport))) AS n,
         bool_or(originating_airport IS NULL OR destination_airport IS NULL) AS has_null,
         min(upper(originating_airport)) AS o, min(upper(destination_airport)) AS d
  FROM flight_schedules GROUP BY flight_number),
leg AS (SELECT f.flight_code, r.n, r.has_null, r.o, r.d FROM flights f JOIN route r USING (flight_number))
SELECT q.request_id,
       CASE
         WHEN a.flight_code IS NULL OR b.flight_code IS NULL THEN 'unknown_flight'
         WHEN a.n = 1 AND b.n = 1 AND NOT a.has_null AND NOT b.has_null AND a.o = b.d AND a.d = b.o THEN NULL
         ELSE 'route_mismatch'
       END AS reject_reason
FROM booking_requests q
LEFT JOIN leg a ON a.flight_code = q.flight_code
LEFT JOIN leg b ON b.flight_code = q.return_code
