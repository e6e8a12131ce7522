-- The response history with the run date's unseen fixed-line responses added.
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
collections AS (
    SELECT
        *,
        TRY_CAST(regexp_extract(cells[1], '^-?\d+$') AS BIGINT) AS subscriber_id,
        TRY_CAST(regexp_extract(cells[2], '^-?\d+$') AS BIGINT) AS response_id,
        try_strptime(cells[3], '%Y-%m-%d %H:%M:%S')::TIMESTAMPTZ AS ts,
        cells[4] AS code,
        TRY_CAST(regexp_extract(cells[5], '^-?\d+$') AS BIGINT) AS campaign_id,
        TRY_CAST(
            regexp_extract(cells[6], '^-?\d+(\.\d\d?)?$') AS DECIMAL(12, 2)
        ) AS promised_amount,
        len(cells) = 6
            AND (subscriber_id IS NULL) = (cells[1] IS NULL)
            AND (response_id IS NULL) = (cells[2] IS NULL)
            AND (ts IS NULL) = (cells[3] IS NULL)
            AND (campaign_id IS NULL) = (cells[5] IS NULL)
            AND (promised_amount IS NULL) = (cells[6] IS NULL) AS well_formed
    FROM split_lines
    WHERE feed IN ('collections', 'collections_postpaid')
),
onboarding AS (
    SELECT
        *,
        TRY_CAST(regexp_extract(cells[1], '^-?\d+$') AS BIGINT) AS response_id,
        TRY_CAST(regexp_extract(cells[2], '^-?\d+$') AS BIGINT) AS subscriber_id,
        try_strptime(cells[3], '%Y-%m-%d %H:%M:%S')::TIMESTAMPTZ AS ts,
        cells[4] AS code,
        len(cells) = 4
            AND (response_id IS NULL) = (cells[1] IS NULL)
            AND (subscriber_id IS NULL) = (cells[2] IS NULL)
            AND (ts IS NULL) = (cells[3] IS NULL) AS well_formed
    FROM split_lines
    WHERE feed = 'onboarding'
),
accepted AS (
    SELECT * REPLACE (nullif(upper(trim(code, ' ')), '') AS code)
    FROM (FROM call_responses UNION ALL BY NAME FROM collections UNION ALL BY NAME FROM onboarding)
    WHERE well_formed AND response_id IS NOT NULL
),
firsts AS (
    SELECT *
    FROM accepted
    WHERE file_dt = DATE '2024-01-31' AND feed <> 'collections_postpaid'
    QUALIFY row_number() OVER (
        PARTITION BY feed, response_id ORDER BY uri, line_no
    ) = 1
)
SELECT DISTINCT feed, response_id, subscriber_id, campaign_id, code, ts, false AS added
FROM response_history
UNION ALL
SELECT feed, response_id, subscriber_id, campaign_id, code, ts, true
FROM firsts
ANTI JOIN response_history USING (feed, response_id)
