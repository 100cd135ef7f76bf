SELECT lower(trim(card_issued_by)) AS issuer, count(*) AS bookings,
       count(*) / (SELECT count(*) FROM bookings WHERE card_issued_by IS NOT NULL) AS share
FROM bookings WHERE card_issued_by IS NOT NULL GROUP BY 1
