-- Per feed and ingestion date: postings seen, first seen and last seen that date.
WITH sightings AS (
    SELECT 'remoteok' AS source, id AS job_id, ingestion_date FROM array_sightings WHERE id IS NOT NULL
    UNION ALL
    SELECT 'arbeitnow' AS source, slug AS job_id, ingestion_date FROM paged_sightings WHERE slug IS NOT NULL
),
recurrence AS (
    SELECT source, job_id, min(ingestion_date) AS first_date, max(ingestion_date) AS last_date
    FROM sightings GROUP BY source, job_id
),
seen AS (
    SELECT source, ingestion_date, CAST(count(DISTINCT job_id) AS BIGINT) AS seen
    FROM sightings GROUP BY source, ingestion_date
)
SELECT s.source, s.ingestion_date, s.seen,
       CAST((SELECT count(*) FROM recurrence r WHERE r.source = s.source AND r.first_date = s.ingestion_date) AS BIGINT) AS new,
       CAST((SELECT count(*) FROM recurrence r WHERE r.source = s.source AND r.last_date = s.ingestion_date) AS BIGINT) AS last_seen
FROM seen s
