-- The size of every delivery as it was delivered.
SELECT
    uri,
    delivered_at,
    delivered_at::DATE AS delivery_dt,
    count(*) AS archived_lines,
    sum(strlen(line_text))::BIGINT AS archived_bytes
FROM delivery_lines
GROUP BY ALL
