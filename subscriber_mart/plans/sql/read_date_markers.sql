-- The date in the first cell of each current marker file.
WITH file_lines AS (
    SELECT *
    FROM delivery_lines
    WHERE regexp_full_match(uri, 'store://[^/]+/markers/[^/]+\.csv')
    QUALIFY delivered_at = max(delivered_at) OVER (PARTITION BY uri)
),
markers AS (
    SELECT
        uri,
        delivered_at,
        arg_min(line_text, line_no) FILTER (line_no <> 1 AND line_text <> '') AS first_line
    FROM file_lines
    GROUP BY uri, delivered_at
)
SELECT
    uri,
    regexp_extract(uri, '([^/]+)\.csv$', 1) AS marker,
    delivered_at,
    TRY_CAST(
        trim(regexp_extract(first_line, '^(\d{4}-\d\d-\d\d|"\d{4}-\d\d-\d\d")(,|$)', 1), '"')
        AS DATE
    ) AS marker_dt
FROM markers
