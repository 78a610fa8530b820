-- Top-level keys of landed JSON-object lines per feed: first and last date and line count.
WITH lines AS (
    SELECT DISTINCT source, ingestion_date, file_name, line_no, line FROM landing_lines
),
objects AS (
    SELECT source, ingestion_date, line FROM lines
    WHERE json_valid(line) AND json_type(line) = 'OBJECT'
)
SELECT source, k AS key_name, min(ingestion_date) AS first_date, max(ingestion_date) AS last_date,
       CAST(count(*) AS BIGINT) AS line_count
FROM objects, unnest(json_keys(line)) AS t(k)
GROUP BY source, k
