-- The distinct lines of each delivery set against those of the one before under the same name.
WITH deliveries AS (
    SELECT uri, delivered_at, list(DISTINCT line_text) AS lines
    FROM delivery_lines
    GROUP BY ALL
)
SELECT
    uri,
    delivered_at,
    lag(delivered_at) OVER same_name AS previous_delivered_at,
    len(list_intersect(lines, lag(lines) OVER same_name)) AS kept_lines,
    len(lines) - kept_lines AS added_lines,
    len(lag(lines) OVER same_name) - kept_lines AS removed_lines
FROM deliveries
WINDOW same_name AS (PARTITION BY uri ORDER BY delivered_at)
QUALIFY previous_delivered_at IS NOT NULL
