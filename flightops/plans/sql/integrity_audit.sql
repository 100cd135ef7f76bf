SELECT 'flights' AS table_name, 'unknown_flight_number' AS check_name, count(*) AS violations FROM flights f
WHERE f.flight_number IS NULL OR f.flight_number NOT IN (SELECT flight_number FROM flight_schedules)
UNION ALL
SELECT 'flights', 'unknown_aircraft', count(*) FROM flights f
WHERE f.aircraft_id IS NULL OR f.aircraft_id NOT IN (SELECT aircraft_id FROM aircraft_seats)
UNION ALL
SELECT 'flights', 'duplicate_number_date', count(*) FROM flights f
WHERE (SELECT count(*) FROM flights g WHERE g.flight_number = f.flight_number AND g.flight_date = f.flight_date) > 1
UNION ALL
SELECT 'schedule_weekdays', 'unknown_flight_number', count(*) FROM schedule_weekdays w
WHERE w.flight_number NOT IN (SELECT flight_number FROM flight_schedules)
UNION ALL
SELECT 'flight_schedules', 'conflicting_route', count(*) FROM flight_schedules s
WHERE (SELECT count(DISTINCT (upper(t.originating_airport), upper(t.destination_airport)))
       FROM flight_schedules t WHERE t.flight_number = s.flight_number) > 1
UNION ALL
SELECT 'bookings', 'unknown_flight', count(*) FROM bookings b
WHERE b.flight_code IS NULL OR b.flight_code NOT IN (SELECT flight_code FROM flights)
UNION ALL
SELECT 'passengers', 'unknown_booking', count(*) FROM passengers p
WHERE p.booking_number IS NULL OR p.booking_number NOT IN (SELECT booking_number FROM bookings)
UNION ALL
SELECT 'passengers', 'unknown_seat', count(*) FROM passengers p
WHERE p.seat_id IS NULL OR p.seat_id NOT IN (SELECT seat_id FROM aircraft_seats)
UNION ALL
SELECT 'passengers', 'repeated_row', count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM passengers))
FROM passengers
UNION ALL
SELECT 'bookings', 'repeated_key', count(*) FROM bookings b
WHERE EXISTS (SELECT 1 FROM bookings c WHERE c.flight_code = b.flight_code AND c.time_of_booking = b.time_of_booking
              AND lower(c.card_issued_by) = lower(b.card_issued_by)
              AND lower(c.cardholders_name) = lower(b.cardholders_name) AND c.booking_number < b.booking_number)
