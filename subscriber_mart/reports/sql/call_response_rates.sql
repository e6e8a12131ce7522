-- Per call campaign, the subscribers called and those who then responded or accepted.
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
call_responses AS (
    SELECT
        *,
        TRY_CAST(regexp_extract(cells[1], '^-?\d+$') AS BIGINT) AS response_id,
        TRY_CAST(regexp_extract(cells[2], '^-?\d+$') AS BIGINT) AS subscriber_id,
        TRY_CAST(regexp_extract(cells[3], '^-?\d+$') AS BIGINT) AS campaign_id,
        cells[4] AS code,
        try_strptime(cells[5], '%Y-%m-%d %H:%M:%S')::TIMESTAMPTZ AS ts,
        cells[6] AS remark,
        len(cells) = 6
            AND (response_id IS NULL) = (cells[1] IS NULL)
            AND (subscriber_id IS NULL) = (cells[2] IS NULL)
            AND (campaign_id IS NULL) = (cells[3] IS NULL)
            AND (ts IS NULL) = (cells[5] IS NULL) AS well_formed
    FROM split_lines
    WHERE feed IN ('callme_prior', 'callme_post')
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
),
calls AS (
    SELECT feed[:-9] AS feed, campaign_id, subscriber_id, min(ts) AS called_at
    FROM call_records
    WHERE well_formed AND subscriber_id IS NOT NULL AND campaign_id IS NOT NULL AND ts IS NOT NULL
    GROUP BY 1, 2, 3
)
SELECT
    c.feed,
    c.campaign_id,
    count(DISTINCT c.subscriber_id) AS called,
    count(DISTINCT r.subscriber_id) AS responded,
    count(DISTINCT r.subscriber_id) FILTER (upper(trim(code, ' ')) = 'ACCEPTED') AS accepted,
    responded / called AS response_rate
FROM calls c
LEFT JOIN call_responses r
    ON r.well_formed
    AND r.feed = c.feed
    AND r.campaign_id = c.campaign_id
    AND r.subscriber_id = c.subscriber_id
    AND r.ts >= called_at
GROUP BY c.feed, c.campaign_id
