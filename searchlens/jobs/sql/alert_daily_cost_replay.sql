WITH ticks AS (SELECT tick FROM minutes WHERE minute_no % 60 = 0)
SELECT tick AS evaluated_at, sum(credits_used)::DOUBLE AS credits_today,
    row_number() OVER (ORDER BY tick) AS fire_count
FROM ticks JOIN metering ON start_time::DATE = tick::DATE AND start_time < tick
WHERE warehouse_name = 'monitor_wh'
GROUP BY tick
HAVING sum(credits_used) > 10
