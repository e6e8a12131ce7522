-- Every data line of the current snapshot extracts, typed or rejected.
WITH file_lines AS (
    SELECT *
    FROM delivery_lines
    WHERE regexp_full_match(uri, 'store://[^/]+/snapshots/[^/]+\.csv')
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
records AS (
    SELECT
        *,
        TRY_CAST(regexp_extract(cells[1], '^-?\d+$') AS BIGINT) AS subscriber_id,
        TRY_CAST(regexp_extract(cells[2], '^-?\d+$') AS BIGINT) AS account_id,
        TRY_CAST(regexp_extract(cells[3], '^\d{4}-\d\d-\d\d$') AS DATE) AS dt,
        TRY_CAST(regexp_extract(cells[4], '^-?\d+$') AS BIGINT) AS plan_id,
        cells[5] AS status,
        TRY_CAST(
            regexp_extract(cells[6], '^-?\d+(\.\d\d?)?$') AS DECIMAL(12, 2)
        ) AS balance,
        cells[7] AS remark,
        len(cells) = 7
            AND (subscriber_id IS NULL) = (cells[1] IS NULL)
            AND (account_id IS NULL) = (cells[2] IS NULL)
            AND (dt IS NULL) = (cells[3] IS NULL)
            AND (plan_id IS NULL) = (cells[4] IS NULL)
            AND (balance IS NULL) = (cells[6] IS NULL) AS well_formed
    FROM split_lines
)
SELECT uri, false AS rejected, subscriber_id, account_id, dt, plan_id, status, balance, remark
FROM records
WHERE well_formed
UNION ALL BY NAME
SELECT uri, true AS rejected, line_text AS raw_line
FROM records
WHERE NOT well_formed
