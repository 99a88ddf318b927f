-- Every page's payload, and the first page with the same one if it has at least 100 bytes.
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha256(coalesce(html, '')) AS payload_digest
    FROM pages
),
compared AS (
    SELECT *, nullif(min(page_id) FILTER (payload_bytes >= 100) OVER (PARTITION BY payload_digest), page_id) AS earlier
    FROM payloads
)
SELECT * EXCLUDE (earlier), if(earlier IS NULL, 'response', 'revisit') AS record_type, earlier AS refers_to
FROM compared
