-- Postings with more than one distinct content version, and which fields changed.
WITH sightings AS (
    SELECT 'remoteok' AS source, id AS job_id, position AS title, company, location,
           coalesce(apply_url, url) AS url, description, tags, 'true' AS remote, epoch
    FROM array_sightings
    UNION ALL
    SELECT 'arbeitnow', slug, title, company_name, location, url, description, tags,
           CASE WHEN remote IS NULL THEN NULL WHEN remote = 'true' THEN 'true' ELSE 'false' END, created_at
    FROM paged_sightings
),
typed AS (
    SELECT source, job_id, title, company, location, url, description,
           CASE WHEN json_valid(tags) AND json_type(tags) = 'ARRAY' THEN json(tags) END AS tags,
           remote,
           CASE WHEN regexp_full_match(trim(epoch, ' '), '-?[0-9]+') AND length(trim(epoch, ' ')) < 19
                THEN CAST(trim(epoch, ' ') AS BIGINT) END AS posted_at
    FROM sightings WHERE job_id IS NOT NULL
),
versions AS (SELECT DISTINCT * FROM typed)
SELECT source, job_id, CAST(count(*) AS BIGINT) AS versions,
       count(DISTINCT title) + max(CASE WHEN title IS NULL THEN 1 ELSE 0 END) > 1 AS title_changed,
       count(DISTINCT company) + max(CASE WHEN company IS NULL THEN 1 ELSE 0 END) > 1 AS company_changed,
       count(DISTINCT description) + max(CASE WHEN description IS NULL THEN 1 ELSE 0 END) > 1 AS description_changed
FROM versions
GROUP BY source, job_id
HAVING count(*) >= 2
