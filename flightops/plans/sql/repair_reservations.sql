WITH good AS (
  SELECT * FROM bookings b WHERE EXISTS (SELECT 1 FROM flights f WHERE f.flight_code = b.flight_code)
),
home AS (
  SELECT a.booking_number, least(a.booking_number, coalesce(min(o.booking_number), a.booking_number)) AS kept_as
  FROM good a
  LEFT JOIN good o ON o.flight_code = a.flight_code AND o.time_of_booking = a.time_of_booking
    AND lower(o.card_issued_by) = lower(a.card_issued_by) AND lower(o.cardholders_name) = lower(a.cardholders_name)
  GROUP BY a.booking_number
),
people AS (
  SELECT DISTINCT p.person_name, p.person_id, p.seat_id, p.price_id, h.kept_as
  FROM passengers p JOIN home h ON h.booking_number = p.booking_number
)
SELECT b.booking_number,
       CASE WHEN h.kept_as IS NULL THEN 'quarantined' WHEN h.kept_as = b.booking_number THEN 'kept' ELSE 'merged' END AS status,
       h.kept_as,
       (SELECT count(*) FROM people p WHERE p.kept_as = b.booking_number) AS passengers
FROM bookings b LEFT JOIN home h ON h.booking_number = b.booking_number
