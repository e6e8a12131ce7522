-- How far each feed's target is behind, and the source days that it skipped.
WITH loads AS (
    SELECT *, try_strptime(
        replace(regexp_extract(data_day, '^(\d{8}|\d{4}-\d\d-\d\d)$'), '-', ''), '%Y%m%d'
    )::DATE AS data_dt
    FROM feed_loads
),
pairs AS (
    SELECT
        feed,
        max(data_dt) FILTER (side = 'SOURCE') AS src,
        max(data_dt) FILTER (side = 'TARGET') AS tgt,
        coalesce(tgt, DATE '2024-01-30') AS assumed
    FROM loads
    GROUP BY feed
),
uncopied AS (
    SELECT feed, data_dt FROM loads WHERE side = 'SOURCE'
    EXCEPT
    SELECT feed, data_dt FROM loads WHERE side = 'TARGET'
)
SELECT
    feed, src, tgt,
    src IS NULL OR coalesce(tgt >= src, false) AS caught_up,
    if(src < tgt, 0, src - tgt)::INT AS days_behind,
    if(src < assumed, 0, src - assumed)::INT AS assumed_days_behind,
    (SELECT count(*) FROM uncopied WHERE feed = pairs.feed AND data_dt < tgt) AS skipped_days
FROM pairs
