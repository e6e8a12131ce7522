-- Every day key of the snapshots and recharges, set against its rows' own days.
WITH keys AS (
    SELECT 'subscriber_snapshots' AS table_name, snap_key AS day_key, dt FROM subscriber_snapshots
    UNION ALL
    SELECT 'recharges', day_key, ts::DATE FROM recharges
),
parsed AS (
    SELECT *, try_strptime(regexp_extract(day_key::VARCHAR, '^\d{8}$'), '%Y%m%d')::DATE AS key_dt
    FROM keys
)
SELECT
    table_name, day_key, key_dt,
    key_dt::VARCHAR AS iso_day,
    count(*) AS row_count,
    count(*) FILTER (key_dt IS DISTINCT FROM dt) AS mismatched_rows,
    coalesce(key_dt = max(key_dt) OVER (PARTITION BY table_name), false) AS is_watermark
FROM parsed
GROUP BY table_name, day_key, key_dt
