SELECT flight_number, list_sort(list(DISTINCT weekday)) AS weekdays
FROM schedule_weekdays WHERE weekday IS NOT NULL GROUP BY flight_number
