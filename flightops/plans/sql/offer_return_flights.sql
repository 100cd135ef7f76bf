WITH route AS (
  SELECT flight_number, min(upper(originating_airport)) AS origin, min(upper(destination_airport)) AS destination
  FROM flight_schedules GROUP BY flight_number
  HAVING count(DISTINCT (upper(originating_airport), upper(destination_airport))) = 1
     AND NOT bool_or(originating_airport IS NULL OR destination_airport IS NULL)
),
vacant AS (
  SELECT f.flight_code, count(*) AS seats
  FROM flights f JOIN aircraft_seats s ON s.aircraft_id = f.aircraft_id
  WHERE NOT EXISTS (
    SELECT 1 FROM bookings b JOIN passengers p ON p.booking_number = b.booking_number
    WHERE b.flight_code = f.flight_code AND p.seat_id = s.seat_id)
  GROUP BY f.flight_code
),
leg AS (
  SELECT f.flight_code, r.origin, r.destination, t.departs_at, t.arrives_at, coalesce(v.seats, 0) AS seats
  FROM flights f JOIN route r ON r.flight_number = f.flight_number
  JOIN flight_departures t ON t.flight_code = f.flight_code
  LEFT JOIN vacant v ON v.flight_code = f.flight_code
),
party AS (
  SELECT b.booking_number, b.flight_code, count(p.booking_number) AS party
  FROM bookings b LEFT JOIN (SELECT DISTINCT * FROM passengers) p ON p.booking_number = b.booking_number
  GROUP BY b.booking_number, b.flight_code
),
offer AS (
  SELECT p.booking_number, min((back.departs_at, back.flight_code)) AS first
  FROM party p JOIN leg there ON there.flight_code = p.flight_code
  JOIN leg back ON back.origin = there.destination AND back.destination = there.origin
    AND back.departs_at >= there.arrives_at AND back.seats >= p.party
  WHERE p.party > 0
  GROUP BY p.booking_number
)
SELECT p.booking_number, p.party, o.first[2] AS return_code, o.first[1] AS departs_at
FROM party p LEFT JOIN offer o ON o.booking_number = p.booking_number
