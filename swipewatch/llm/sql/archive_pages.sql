-- The WARC record of every page. A later page with a known payload of 100 bytes or more is a revisit.
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha256(coalesce(html, '')) AS payload_digest
    FROM pages
), firsts AS (
    SELECT *, if(payload_bytes >= 100, min(page_id) OVER (PARTITION BY payload_digest), page_id) AS first_id
    FROM payloads
)
SELECT
    page_id, payload_bytes, payload_digest,
    if(first_id = page_id, 'response', 'revisit') AS record_type,
    nullif(first_id, page_id) AS refers_to
FROM firsts
