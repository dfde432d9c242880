WITH days AS (
    SELECT event_timestamp::DATE AS day, count(*) AS volume, min(day) OVER () AS first_day
    FROM requests
    WHERE event_timestamp BETWEEN as_of - INTERVAL 3 MONTH AND as_of
    GROUP BY day
),
line AS (
    SELECT min(day) AS first_day,
        CASE WHEN count(*) > 1 THEN regr_slope(volume, day - first_day) END AS slope,
        regr_intercept(volume, day - first_day) AS intercept
    FROM days
),
ahead AS (
    SELECT as_of::DATE + step::INT AS forecast_date,
        intercept + slope * (forecast_date - first_day) AS fitted
    FROM line, run, generate_series(1, 30) AS steps(step)
)
SELECT forecast_date,
    if(fitted < 0, 0, fitted) AS predicted_daily_requests,
    predicted_daily_requests * 0.001 AS predicted_daily_credits,
    predicted_daily_credits * 3 AS predicted_daily_cost_usd
FROM ahead
