-- The well-formed call records of six file days.
WITH file_lines AS (
    SELECT
        *,
        regexp_extract(uri, '/([a-z_]+)_\d{8}\.csv$', 1) AS feed,
        try_strptime(regexp_extract(uri, '_(\d{8})\.csv$', 1), '%Y%m%d')::DATE AS file_dt
    FROM delivery_lines
    WHERE regexp_extract(uri, '^store://[^/]+/feedback/(.*)$', 1)
        = if(feed = 'onboarding', '', 'dt=' || file_dt || '/')
            || feed || strftime(file_dt, '_%Y%m%d.csv')
    QUALIFY delivered_at = max(delivered_at) OVER (PARTITION BY uri)
),
split_lines AS (
    SELECT *, [
        nullif(if(cell LIKE '"%"', replace(cell[2:-2], '""', '"'), cell), '')
        FOR cell IN regexp_extract_all(',' || line_text, ',("(?:[^"]|"")*"|[^,]*)', 1)
    ] AS cells
    FROM file_lines
    WHERE line_no <> 1 AND line_text <> ''
),
call_records AS (
    SELECT
        *,
        TRY_CAST(regexp_extract(cells[1], '^-?\d+$') AS BIGINT) AS record_id,
        TRY_CAST(regexp_extract(cells[2], '^-?\d+$') AS BIGINT) AS subscriber_id,
        TRY_CAST(regexp_extract(cells[3], '^-?\d+$') AS BIGINT) AS campaign_id,
        try_strptime(cells[4], '%Y-%m-%d %H:%M:%S')::TIMESTAMPTZ AS ts,
        len(cells) = 4
            AND (record_id IS NULL) = (cells[1] IS NULL)
            AND (subscriber_id IS NULL) = (cells[2] IS NULL)
            AND (campaign_id IS NULL) = (cells[3] IS NULL)
            AND (ts IS NULL) = (cells[4] IS NULL) AS well_formed
    FROM split_lines
    WHERE feed IN ('callme_prior_records', 'callme_post_records')
)
SELECT uri, feed, file_dt, record_id, subscriber_id, campaign_id, ts
FROM call_records
WHERE well_formed AND file_dt BETWEEN DATE '2024-01-26' AND DATE '2024-01-31'
