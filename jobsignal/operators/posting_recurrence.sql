-- First and last ingestion date and number of distinct dates per posting.
WITH sightings AS (
    SELECT 'remoteok' AS source, id AS job_id, ingestion_date FROM array_sightings
    UNION ALL
    SELECT 'arbeitnow' AS source, slug AS job_id, ingestion_date FROM paged_sightings
)
SELECT source, job_id,
       min(ingestion_date) AS first_seen_ingestion_date,
       max(ingestion_date) AS last_seen_ingestion_date,
       CAST(count(DISTINCT ingestion_date) AS BIGINT) AS times_seen
FROM sightings
WHERE job_id IS NOT NULL
GROUP BY source, job_id
