SELECT flight_number,
       count(DISTINCT (upper(originating_airport), upper(destination_airport))) AS routes,
       bool_or(originating_airport IS NULL OR destination_airport IS NULL) AS has_null
FROM flight_schedules GROUP BY flight_number
HAVING count(DISTINCT (upper(originating_airport), upper(destination_airport))) > 1
    OR bool_or(originating_airport IS NULL OR destination_airport IS NULL)
