-- The fixed-line rows after a trip through CSV, which turns only empty text into null.
SELECT * REPLACE (
    nullif(status, '') AS status, nullif(district, '') AS district, nullif(remark, '') AS remark
)
FROM subscriber_snapshots
WHERE market = 'FIXED'
