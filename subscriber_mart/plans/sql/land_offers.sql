-- The complete, well-formed lines of the current offer files.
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
)
SELECT uri, subscriber_id, offer_id, score
FROM offers
WHERE well_formed AND list_count(cells) = 3
