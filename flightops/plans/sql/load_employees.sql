WITH c AS (
  SELECT row_id,
         CASE WHEN first_name IS NULL OR last_name IS NULL OR salary IS NULL THEN 'null_value'
              WHEN length(first_name) > 35 OR length(last_name) > 35 OR coalesce(length(position) > 45, false)
                THEN 'too_long' END AS reject_reason
  FROM new_employees)
SELECT row_id, CASE WHEN reject_reason IS NULL THEN 'accepted' ELSE 'rejected' END AS status, reject_reason,
       CASE WHEN reject_reason IS NULL THEN (SELECT coalesce(max(employee_id), 0) FROM employees)
         + row_number() OVER (PARTITION BY reject_reason IS NULL ORDER BY row_id) END AS employee_id
FROM c
