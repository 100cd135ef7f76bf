SELECT row_id,
       CASE WHEN first_name IS NULL OR last_name IS NULL OR salary IS NULL THEN 'null_value'
            WHEN length(first_name) > 35 OR length(last_name) > 35 OR coalesce(length(position) > 45, false)
              THEN 'too_long' END AS reject_reason
FROM new_employees
