WITH route AS (
  SELECT flight_number,
         count(DISTINCT (upper(originating_airport), upper(destination_airport))) AS n,
         bool_or(originating_airport IS NULL OR destination_airport IS NULL) AS has_null,
         min(upper(originating_airport)) AS o, min(upper(destination_airport)) AS d
  FROM flight_schedules GROUP BY flight_number),
leg AS (SELECT f.flight_code, r.n, r.has_null, r.o, r.d FROM flights f JOIN route r USING (flight_number)),
pieces AS (
  SELECT request_id, unnest(string_split(manifest, '|')) AS piece,
         generate_subscripts(string_split(manifest, '|'), 1) AS record_no
  FROM booking_requests WHERE manifest IS NOT NULL),
records AS (
  SELECT request_id, record_no, piece, string_split(piece, ',') AS f FROM pieces WHERE trim(piece) <> ''),
parsed AS (
  SELECT *, coalesce(len(f) = 4
           AND regexp_full_match(f[3], ' *[0-9]+ *') AND TRY_CAST(trim(f[3]) AS BIGINT) IS NOT NULL
           AND regexp_full_match(f[4], ' *[0-9]+ *') AND TRY_CAST(trim(f[4]) AS BIGINT) IS NOT NULL
           AND length(piece) <= 255 AND length(f[1]) <= 75 AND length(f[2]) <= 35, false) AS good
  FROM records),
man AS (SELECT request_id, count(*) AS records, bool_or(NOT good) AS bad FROM parsed GROUP BY request_id),
checked AS (
  SELECT q.request_id, q.flight_code, q.return_code, q.time_of_booking, q.card_issued_by, q.cardholders_name,
         coalesce(m.records, 0) AS passengers,
         CASE
           WHEN a.flight_code IS NULL OR b.flight_code IS NULL THEN 'unknown_flight'
           WHEN NOT (a.n = 1 AND b.n = 1 AND NOT a.has_null AND NOT b.has_null AND a.o = b.d AND a.d = b.o)
             THEN 'route_mismatch'
           WHEN q.time_of_booking IS NULL OR q.card_issued_by IS NULL OR q.cardholders_name IS NULL THEN 'null_value'
           WHEN length(q.card_issued_by) > 35 OR length(q.cardholders_name) > 55 THEN 'too_long'
           WHEN coalesce(m.bad, false) THEN 'malformed_manifest'
         END AS r
  FROM booking_requests q
  LEFT JOIN leg a ON a.flight_code = q.flight_code
  LEFT JOIN leg b ON b.flight_code = q.return_code
  LEFT JOIN man m ON m.request_id = q.request_id),
plegs AS (
  SELECT request_id, flight_code AS code, time_of_booking AS t, lower(card_issued_by) AS i,
         lower(cardholders_name) AS h FROM checked WHERE r IS NULL
  UNION ALL
  SELECT request_id, return_code, time_of_booking, lower(card_issued_by), lower(cardholders_name)
  FROM checked WHERE r IS NULL),
dup AS (
  SELECT DISTINCT l.request_id FROM plegs l
  WHERE EXISTS (SELECT 1 FROM bookings b WHERE b.flight_code = l.code AND b.time_of_booking = l.t
                AND lower(b.card_issued_by) = l.i AND lower(b.cardholders_name) = l.h)
     OR EXISTS (SELECT 1 FROM plegs o WHERE o.code = l.code AND o.t = l.t AND o.i = l.i AND o.h = l.h
                AND o.request_id < l.request_id)),
verd AS (
  SELECT c.*, coalesce(c.r, CASE WHEN d.request_id IS NOT NULL THEN 'duplicate_booking' END) AS reject_reason
  FROM checked c LEFT JOIN dup d ON d.request_id = c.request_id),
num AS (
  SELECT request_id,
         (SELECT coalesce(max(booking_number), 0) FROM bookings) + 2 * row_number() OVER (ORDER BY request_id) - 1
           AS outbound_booking_number
  FROM verd WHERE reject_reason IS NULL),
result AS (
  SELECT v.request_id, CASE WHEN v.reject_reason IS NULL THEN 'booked' ELSE 'rejected' END AS status,
         v.reject_reason, n.outbound_booking_number, n.outbound_booking_number + 1 AS return_booking_number,
         CAST(v.passengers AS INTEGER) AS passengers,
         v.flight_code, v.return_code, v.time_of_booking, v.card_issued_by, v.cardholders_name
  FROM verd v LEFT JOIN num n ON n.request_id = v.request_id)
SELECT request_id, status, reject_reason, outbound_booking_number, return_booking_number, passengers FROM result
