-- Delivered files grouped by header text.
WITH headers AS (SELECT object_key, line AS header FROM raw_bar_lines WHERE line_no = 1),
body AS (SELECT object_key, count(*) AS n FROM raw_bar_lines WHERE line_no > 1 AND line <> '' GROUP BY object_key)
SELECT header,
       CASE WHEN contains(header, ';') THEN ';' ELSE ',' END AS delimiter,
       CAST(len(string_split(header, CASE WHEN contains(header, ';') THEN ';' ELSE ',' END)) AS INTEGER) AS n_columns,
       count(*) AS n_files,
       CAST(coalesce(sum(n), 0) AS BIGINT) AS n_lines
FROM headers h LEFT JOIN body b USING (object_key)
GROUP BY header
