SELECT DISTINCT f.flight_code, f.flight_number, upper(s.originating_airport) AS originating_airport,
       upper(s.destination_airport) AS destination_airport
FROM flights f JOIN flight_schedules s ON s.flight_number = f.flight_number
