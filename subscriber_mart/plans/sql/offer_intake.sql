-- The three best offers of each known prepaid subscriber in the current offer files.
WITH file_lines AS (
    SELECT *
    FROM delivery_lines
    WHERE regexp_full_match(uri, 'store://[^/]+/offers/offers\.csv')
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
offers AS (
    SELECT
        *,
        TRY_CAST(regexp_extract(cells[1], '^-?\d+$') AS BIGINT) AS subscriber_id,
        TRY_CAST(regexp_extract(cells[2], '^-?\d+$') AS BIGINT) AS offer_id,
        TRY_CAST(
            regexp_extract(cells[3], '^-?\d+(\.\d\d?)?$') AS DECIMAL(3, 2)
        ) AS score,
        len(cells) = 3
            AND (subscriber_id IS NULL) = (cells[1] IS NULL)
            AND (offer_id IS NULL) = (cells[2] IS NULL)
            AND (score IS NULL) = (cells[3] IS NULL) AS well_formed
    FROM split_lines
),
ranked AS (
    SELECT
        subscriber_id,
        row_number() OVER (
            PARTITION BY subscriber_id ORDER BY max(score) DESC, offer_id
        )::INT AS offer_rank,
        offer_id,
        max(score) AS score
    FROM offers
    WHERE subscriber_id IS NOT NULL AND offer_id IS NOT NULL AND score IS NOT NULL AND well_formed
    GROUP BY subscriber_id, offer_id
    QUALIFY offer_rank <= 3
),
staged AS (
    SELECT * REPLACE (nullif(upper(trim(status, ' ')), '') AS status)
    FROM subscriber_snapshots
    WHERE subscriber_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY market, subscriber_id, dt ORDER BY row_id DESC) = 1
),
base AS (
    SELECT *
    FROM staged
    WHERE (market, dt) IN (
        SELECT (market, max(dt))
        FROM subscriber_snapshots
        WHERE dt <= DATE '2024-01-31'
        GROUP BY market
    )
)
SELECT *
FROM ranked
WHERE subscriber_id IN (SELECT subscriber_id FROM base WHERE market = 'PREPAID')
