WITH pieces AS (
  SELECT request_id, unnest(string_split(manifest, '|')) AS piece,
         generate_subscripts(string_split(manifest, '|'), 1) AS record_no
  FROM booking_requests WHERE manifest IS NOT NULL),
checked AS (
  SELECT request_id, record_no, piece, string_split(piece, ',') AS f FROM pieces WHERE trim(piece) <> ''),
ok AS (
  SELECT *, coalesce(len(f) = 4
           AND regexp_full_match(f[3], ' *[0-9]+ *') AND TRY_CAST(trim(f[3]) AS BIGINT) IS NOT NULL
           AND regexp_full_match(f[4], ' *[0-9]+ *') AND TRY_CAST(trim(f[4]) AS BIGINT) IS NOT NULL
           AND length(piece) <= 255 AND length(f[1]) <= 75 AND length(f[2]) <= 35, false) AS good
  FROM checked)
SELECT request_id, CAST(record_no AS INTEGER) AS record_no,
       CASE WHEN good THEN f[1] END AS person_name, CASE WHEN good THEN f[2] END AS person_id,
       CASE WHEN good THEN CAST(trim(f[3]) AS BIGINT) END AS seat_id,
       CASE WHEN good THEN CAST(trim(f[4]) AS BIGINT) END AS price_id,
       NOT good AS malformed
FROM ok
