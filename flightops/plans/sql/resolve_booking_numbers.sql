WITH legs AS (
  SELECT request_id, 'outbound' AS leg, flight_code AS code, time_of_booking, card_issued_by, cardholders_name
  FROM booking_requests
  UNION ALL
  SELECT request_id, 'return', return_code, time_of_booking, card_issued_by, cardholders_name FROM booking_requests),
m AS (
  SELECT l.request_id, l.leg, count(b.booking_number) AS matches, min(b.booking_number) AS bn
  FROM legs l LEFT JOIN bookings b
    ON b.flight_code = l.code AND b.time_of_booking = l.time_of_booking
   AND lower(b.card_issued_by) = lower(l.card_issued_by) AND lower(b.cardholders_name) = lower(l.cardholders_name)
  GROUP BY l.request_id, l.leg)
SELECT request_id, leg, CASE WHEN matches = 1 THEN bn END AS booking_number, matches,
       CASE WHEN matches > 1 THEN 'ambiguous_booking' END AS reason
FROM m
