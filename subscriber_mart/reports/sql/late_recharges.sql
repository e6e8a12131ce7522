-- Recharges booked on a day that earlier arrivals had already reached.
WITH dated AS (
    SELECT DISTINCT
        recharge_id, subscriber_id, amount,
        try_strptime(regexp_extract(day_key::VARCHAR, '^\d{8}$'), '%Y%m%d')::DATE AS dt,
        arrived_at::DATE AS arrival_dt
    FROM recharges
),
compared AS (
    SELECT *, (SELECT max(e.dt) FROM dated e WHERE e.arrival_dt < d.arrival_dt) AS watermark
    FROM dated d
)
SELECT *, (arrival_dt - dt)::INT AS days_late
FROM compared
WHERE dt <= watermark
