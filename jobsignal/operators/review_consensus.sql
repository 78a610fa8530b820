-- Majority label per reviewed posting (null on a tie) and whether reviewers agree.
WITH r AS (
    SELECT source, job_id, lower(trim(domain)) AS domain, lower(trim(broad_field)) AS broad_field
    FROM reviewed_labels
),
votes AS (
    SELECT source, job_id, 'domain' AS kind, domain AS label, count(*) AS n FROM r WHERE domain IS NOT NULL GROUP BY ALL
    UNION ALL
    SELECT source, job_id, 'broad_field', broad_field, count(*) FROM r WHERE broad_field IS NOT NULL GROUP BY ALL
),
ranked AS (
    SELECT *, max(n) OVER (PARTITION BY source, job_id, kind) AS top,
           count(*) OVER (PARTITION BY source, job_id, kind) AS labels
    FROM votes
),
winners AS (
    SELECT source, job_id, kind, CASE WHEN count(*) = 1 THEN min(label) END AS label, max(labels) AS labels
    FROM ranked WHERE n = top GROUP BY source, job_id, kind
)
SELECT c.source, c.job_id, c.reviews,
       max(CASE WHEN w.kind = 'domain' THEN w.label END) AS domain,
       max(CASE WHEN w.kind = 'broad_field' THEN w.label END) AS broad_field,
       coalesce(max(w.labels), 0) <= 1 AS agreed
FROM (SELECT source, job_id, CAST(count(*) AS BIGINT) AS reviews FROM reviewed_labels GROUP BY ALL) c
LEFT JOIN winners w ON w.source = c.source AND w.job_id = c.job_id
GROUP BY c.source, c.job_id, c.reviews
