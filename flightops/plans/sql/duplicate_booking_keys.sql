SELECT booking_number, copies, first_booking_number FROM (
  SELECT booking_number,
         count(*) OVER k AS copies, min(booking_number) OVER k AS first_booking_number
  FROM bookings
  WHERE flight_code IS NOT NULL AND time_of_booking IS NOT NULL AND card_issued_by IS NOT NULL
    AND cardholders_name IS NOT NULL
  WINDOW k AS (PARTITION BY flight_code, time_of_booking, lower(card_issued_by), lower(cardholders_name)))
WHERE copies >= 2
