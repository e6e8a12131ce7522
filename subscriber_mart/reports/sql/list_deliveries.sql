-- A manifest of the deliveries under feedback/.
SELECT
    uri,
    delivered_at,
    split_part(uri, '/', 3) AS host,
    regexp_replace(uri, '^store://[^/]+/', '') AS object_key,
    split_part(uri, '/', -1) AS file_name,
    count(*) AS line_count,
    (sum(strlen(line_text)) + count(*))::BIGINT AS size_bytes,
    delivered_at = max(delivered_at) OVER (PARTITION BY uri) AS is_current
FROM delivery_lines
WHERE regexp_matches(uri, '^store://[^/]+/feedback/')
GROUP BY uri, delivered_at
