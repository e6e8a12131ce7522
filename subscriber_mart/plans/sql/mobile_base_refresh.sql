-- The newest snapshot of each mobile market, going by its day key.
WITH newest AS (
    SELECT *, try_strptime(regexp_extract(snap_key::VARCHAR, '^\d{8}$'), '%Y%m%d')::DATE AS data_dt
    FROM subscriber_snapshots
    WHERE market IN ('PREPAID', 'POSTPAID')
        AND subscriber_id IS NOT NULL
        AND data_dt <= DATE '2024-01-31'
    QUALIFY data_dt = max(data_dt) OVER (PARTITION BY market)
)
SELECT
    market, subscriber_id, data_dt, account_id, plan_id,
    nullif(upper(trim(status, ' ')), '') AS status,
    balance, usage_mb,
    nullif(trim(district, ' '), '') AS district,
    activated_on
FROM newest
QUALIFY row_number() OVER (PARTITION BY market, subscriber_id ORDER BY row_id DESC) = 1
