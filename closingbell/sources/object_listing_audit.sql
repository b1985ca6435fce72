-- Every stored object classified.
WITH o AS (SELECT *, regexp_extract(object_key, '[^/]*$') AS name FROM bar_objects)
SELECT object_key, name,
       CASE WHEN size_bytes = 0 THEN 'empty'
            WHEN starts_with(name, '_') OR starts_with(name, '.') THEN 'hidden'
            WHEN NOT ends_with(name, '.csv') THEN 'not_csv'
            ELSE 'csv' END AS category,
       CASE WHEN regexp_full_match(substr(object_key, 1, 10), '\d{4}-\d{2}-\d{2}')
            THEN try_strptime(substr(object_key, 1, 10), '%Y-%m-%d')::DATE END AS delivery_date,
       size_bytes
FROM o
