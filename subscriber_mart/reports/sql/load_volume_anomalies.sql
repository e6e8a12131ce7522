-- Loads far from the median of the same feed and side on the seven days before.
WITH loads AS (
    SELECT *, try_strptime(
        replace(regexp_extract(data_day, '^(\d{8}|\d{4}-\d\d-\d\d)$'), '-', ''), '%Y%m%d'
    )::DATE AS data_dt
    FROM feed_loads
),
kept AS (
    SELECT *
    FROM loads
    WHERE rows_loaded IS NOT NULL AND data_dt IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY feed, side, data_dt ORDER BY loaded_at DESC, load_id DESC
    ) = 1
),
judged AS (
    SELECT feed, side, k.data_dt, k.load_id, k.rows_loaded, median(earlier.rows_loaded) AS baseline
    FROM kept k
    JOIN kept earlier USING (feed, side)
    WHERE k.data_dt - earlier.data_dt BETWEEN 1 AND 7
    GROUP BY ALL
    HAVING count(*) >= 3
)
SELECT *, if(rows_loaded < baseline / 2, 'LOW', 'HIGH') AS verdict
FROM judged
WHERE rows_loaded < baseline / 2 OR rows_loaded > baseline * 2
