-- One row per date from the first to the last event date, with date parts.
WITH span AS (
    SELECT min(CAST(event_ts AS DATE)) AS lo, max(CAST(event_ts AS DATE)) AS hi FROM fct_transactions
),
days AS (
    SELECT CAST(d AS DATE) AS cal_date
    FROM span, generate_series(CAST(lo AS TIMESTAMP), CAST(hi AS TIMESTAMP), INTERVAL 1 DAY) AS g(d)
    WHERE lo IS NOT NULL
)
SELECT cal_date, CAST(year(cal_date) AS INTEGER) AS year, CAST(quarter(cal_date) AS INTEGER) AS quarter,
       CAST(month(cal_date) AS INTEGER) AS month, CAST(day(cal_date) AS INTEGER) AS day,
       CAST(isodow(cal_date) AS INTEGER) AS day_of_week, CAST(weekofyear(cal_date) AS INTEGER) AS iso_week,
       isodow(cal_date) >= 6 AS is_weekend, CAST(date_trunc('month', cal_date) AS DATE) AS month_start
FROM days
