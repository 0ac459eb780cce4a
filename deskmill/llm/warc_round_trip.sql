WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload, max(page_id) OVER (PARTITION BY coalesce(html, '')) AS holder,
        sha1(coalesce(html, '')) AS digits
    FROM pages
)
SELECT page_id, strlen(payload) AS payload_bytes,
    array_to_string([
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[
            1 + (('0x' || substr(digits, i // 8 * 10 + 1, 10))::BIGINT >> (35 - i % 8 * 5)) % 32]
        FOR i IN range(32)], '') AS payload_digest,
    if(page_id = holder, 'response', 'revisit') AS record_type, nullif(holder, page_id) AS refers_to
FROM payloads
