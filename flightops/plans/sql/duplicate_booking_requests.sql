WITH legs AS (
  SELECT request_id, flight_code AS code, time_of_booking AS t, lower(card_issued_by) AS i,
         lower(cardholders_name) AS h FROM booking_requests
  UNION ALL
  SELECT request_id, return_code, time_of_booking, lower(card_issued_by), lower(cardholders_name)
  FROM booking_requests),
full_legs AS (SELECT * FROM legs WHERE code IS NOT NULL AND t IS NOT NULL AND i IS NOT NULL AND h IS NOT NULL),
per AS (
  SELECT l.request_id,
         bool_or(EXISTS (SELECT 1 FROM bookings b WHERE b.flight_code = l.code AND b.time_of_booking = l.t
                         AND lower(b.card_issued_by) = l.i AND lower(b.cardholders_name) = l.h)) AS repeats_stored,
         min((SELECT min(o.request_id) FROM full_legs o WHERE o.code = l.code AND o.t = l.t AND o.i = l.i
              AND o.h = l.h AND o.request_id < l.request_id)) AS first_request_id
  FROM full_legs l GROUP BY l.request_id)
SELECT * FROM per WHERE repeats_stored OR first_request_id IS NOT NULL
