-- Every recharge once, with its booking day and whether it came late.
SELECT DISTINCT
    recharge_id,
    subscriber_id,
    try_strptime(regexp_extract(day_key::VARCHAR, '^\d{8}$'), '%Y%m%d')::DATE AS dt,
    ts,
    amount,
    arrived_at > ts + INTERVAL 72 HOURS AS late
FROM recharges
