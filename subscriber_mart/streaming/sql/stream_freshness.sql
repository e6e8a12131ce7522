-- The state of each feed that has source loads.
WITH loads AS (
    SELECT *, try_strptime(
        replace(regexp_extract(data_day, '^(\d{8}|\d{4}-\d\d-\d\d)$'), '-', ''), '%Y%m%d'
    )::DATE AS data_dt
    FROM feed_loads
)
SELECT
    feed,
    count(*) FILTER (side = 'SOURCE') AS loads,
    max(data_dt) FILTER (side = 'SOURCE') AS src,
    max(data_dt) FILTER (side = 'TARGET') AS tgt,
    if(src > coalesce(tgt, DATE '-infinity'), 1, if(tgt = DATE '2024-01-30', 2, 0)) AS state
FROM loads
GROUP BY feed
HAVING bool_or(side = 'SOURCE')
