-- What became of each feedback file due from each host in seven days.
WITH hosts AS (
    SELECT DISTINCT regexp_extract(uri, '^store://([^/]+)/', 1) AS host
    FROM delivery_lines
    WHERE host <> ''
),
host_days AS (
    SELECT host, unnest([DATE '2024-01-25' + day::INT FOR day IN range(7)]) AS file_dt FROM hosts
),
host_feeds AS (
    SELECT host, unnest([
        'callme_prior', 'callme_post', 'callme_prior_records', 'callme_post_records',
        'collections', 'collections_postpaid', 'onboarding'
    ]) AS feed, file_dt
    FROM host_days
),
due AS (
    SELECT
        *,
        'store://' || host || '/feedback/' || if(feed = 'onboarding', '', 'dt=' || file_dt || '/')
            || feed || strftime(file_dt, '_%Y%m%d.csv') AS expected_uri
    FROM host_feeds
)
SELECT
    host, feed, file_dt, expected_uri,
    count(DISTINCT delivered_at) AS deliveries,
    min(delivered_at) AS first_delivered_at,
    CASE
        WHEN deliveries = 0 THEN 'MISSING'
        WHEN max(delivered_at) FILTER (line_no <> 1 AND line_text <> '')
            IS DISTINCT FROM max(delivered_at) THEN 'EMPTY'
        WHEN first_delivered_at > file_dt + INTERVAL 15 HOURS THEN 'LATE'
        ELSE 'ON_TIME'
    END AS outcome
FROM due
LEFT JOIN delivery_lines ON uri = expected_uri
GROUP BY host, feed, file_dt, expected_uri
