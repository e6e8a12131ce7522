-- The published table after the runs of 30 and 31 January at 14:00.
WITH markets (market) AS (
    VALUES ('FIXED'), ('POSTPAID'), ('PREPAID')
),
staged AS (
    SELECT * REPLACE (nullif(upper(trim(status, ' ')), '') AS status)
    FROM subscriber_snapshots
    WHERE subscriber_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY market, subscriber_id, dt ORDER BY row_id DESC) = 1
),
inherited AS (
    FROM published_view WHERE data_dt < DATE '2024-01-30'
),
checked_1 AS (
    SELECT
        market,
        (
            SELECT max(dt) FROM subscriber_snapshots s WHERE s.market = m.market AND dt < run_dt
        ) AS src,
        (SELECT max(data_dt) FROM inherited p WHERE p.market = m.market) AS tgt,
        run_dt,
        run_dt - if(market = 'FIXED', 2, 1) AS expected
    FROM (SELECT market, DATE '2024-01-30' AS run_dt FROM markets) m
),
decided_1 AS (
    SELECT market, run_dt, src, CASE
        WHEN market <> 'PREPAID' AND src > coalesce(tgt, DATE '-infinity') THEN 'FULL'
        WHEN tgt = expected THEN 'DERIVED_ONLY'
        WHEN market = 'PREPAID' AND src = expected THEN 'FULL'
        ELSE 'WAIT'
    END AS action
    FROM checked_1
),
after_1 AS (
    SELECT
        run_dt, market, subscriber_id, action, data_dt, account_id, plan_id, status, balance,
        first_seen
    FROM decided_1
    JOIN inherited USING (market)
    WHERE action <> 'FULL'
    UNION ALL
    SELECT
        run_dt, market, subscriber_id, action, dt, account_id, plan_id, status, balance,
        least(dt, earliest)
    FROM decided_1
    JOIN staged USING (market)
    LEFT JOIN (
        SELECT market, subscriber_id, min(first_seen) AS earliest
        FROM inherited
        GROUP BY market, subscriber_id
    ) USING (market, subscriber_id)
    WHERE action = 'FULL' AND dt = src
),
checked_2 AS (
    SELECT
        market,
        (
            SELECT max(dt) FROM subscriber_snapshots s WHERE s.market = m.market AND dt < run_dt
        ) AS src,
        (SELECT max(data_dt) FROM after_1 p WHERE p.market = m.market) AS tgt,
        run_dt,
        run_dt - if(market = 'FIXED', 2, 1) AS expected
    FROM (SELECT market, DATE '2024-01-31' AS run_dt FROM markets) m
),
decided_2 AS (
    SELECT market, run_dt, src, CASE
        WHEN market <> 'PREPAID' AND src > coalesce(tgt, DATE '-infinity') THEN 'FULL'
        WHEN tgt = expected THEN 'DERIVED_ONLY'
        WHEN market = 'PREPAID' AND src = expected THEN 'FULL'
        ELSE 'WAIT'
    END AS action
    FROM checked_2
),
after_2 AS (
    SELECT
        run_dt, market, subscriber_id, action, data_dt, account_id, plan_id, status, balance,
        first_seen
    FROM decided_2
    JOIN (SELECT * EXCLUDE (run_dt, action) FROM after_1) USING (market)
    WHERE action <> 'FULL'
    UNION ALL
    SELECT
        run_dt, market, subscriber_id, action, dt, account_id, plan_id, status, balance,
        least(dt, earliest)
    FROM decided_2
    JOIN staged USING (market)
    LEFT JOIN (
        SELECT market, subscriber_id, min(first_seen) AS earliest
        FROM (FROM inherited UNION ALL BY NAME FROM after_1)
        GROUP BY market, subscriber_id
    ) USING (market, subscriber_id)
    WHERE action = 'FULL' AND dt = src
)
FROM after_1
UNION ALL
FROM after_2
