-- Each feed's watermarks and states at 15:00 on each of seven run dates.
WITH loads AS (
    SELECT *, try_strptime(
        replace(regexp_extract(data_day, '^(\d{8}|\d{4}-\d\d-\d\d)$'), '-', ''), '%Y%m%d'
    )::DATE AS data_dt
    FROM feed_loads
),
runs AS (
    SELECT *, unnest([DATE '2024-01-25' + day::INT FOR day IN range(7)]) AS run_dt FROM loads
),
pairs AS (
    SELECT
        feed,
        run_dt,
        max(data_dt) FILTER (side = 'SOURCE' AND loaded_at <= run_dt + INTERVAL 15 HOURS) AS src,
        max(data_dt) FILTER (side = 'TARGET' AND loaded_at <= run_dt + INTERVAL 15 HOURS) AS tgt,
        run_dt - 1 AS expected
    FROM runs
    GROUP BY feed, run_dt
)
SELECT
    *,
    if(src > coalesce(tgt, DATE '-infinity'), 1, if(tgt = expected, 2, 0)) AS newer_first,
    if(src > coalesce(tgt, DATE '-infinity'), 1, 0) AS newer_only,
    if(tgt = expected, 2, if(src = expected, 1, 0)) AS expected_first
FROM pairs
