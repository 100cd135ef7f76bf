SELECT row_id, coalesce(CAST(flight_date AS TIMESTAMP) < TIMESTAMP '2017-07-01 00:00:00', false) AS past
FROM flight_candidates
