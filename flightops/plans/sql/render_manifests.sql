SELECT b.booking_number,
       coalesce((SELECT string_agg(rec, '|' ORDER BY rec COLLATE "binary") FROM (
         SELECT coalesce(p.person_name, '') || ',' || coalesce(p.person_id, '') || ','
                || coalesce(CAST(p.seat_id AS VARCHAR), '') || ',' || coalesce(CAST(p.price_id AS VARCHAR), '') AS rec
         FROM passengers p WHERE p.booking_number = b.booking_number)), '') AS manifest,
       (SELECT count(*) FROM passengers p WHERE p.booking_number = b.booking_number) AS passengers
FROM bookings b
