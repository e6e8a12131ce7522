-- How often each feed's days were ready and copied by 15:00 on the next day.
WITH loads AS (
    SELECT *, try_strptime(
        replace(regexp_extract(data_day, '^(\d{8}|\d{4}-\d\d-\d\d)$'), '-', ''), '%Y%m%d'
    )::DATE AS data_dt
    FROM feed_loads
),
days AS (
    SELECT
        feed,
        data_dt + INTERVAL 39 HOURS AS due,
        min(loaded_at) FILTER (side = 'SOURCE') AS ready,
        min(loaded_at) FILTER (side = 'TARGET') AS copied
    FROM loads
    WHERE data_dt IS NOT NULL
    GROUP BY feed, data_dt
)
SELECT
    feed,
    count(*) AS source_days,
    count(*) FILTER (ready > due) AS late_source_days,
    count(*) FILTER (copied <= due) AS on_time_days,
    count(*) - count(copied) AS uncopied_days,
    median(epoch_us(copied) - epoch_us(ready)) / 1e6 AS median_copy_seconds
FROM days
WHERE ready IS NOT NULL
GROUP BY feed
