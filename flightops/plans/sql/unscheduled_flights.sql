SELECT flight_code, flight_number, flight_date FROM flights f
WHERE NOT EXISTS (SELECT 1 FROM flight_schedules s WHERE s.flight_number = f.flight_number)
