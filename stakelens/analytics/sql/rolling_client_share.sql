WITH daily AS (
    SELECT day, client, count(*) AS n FROM ${distinct_blocks} GROUP BY ALL
), calendar AS (
    SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day FROM daily
)
SELECT calendar.day, client, sum(n)::BIGINT AS blocks_30d,
       sum(n) / sum(sum(n)) OVER (PARTITION BY calendar.day) AS share
FROM calendar JOIN daily ON daily.day BETWEEN calendar.day - 29 AND calendar.day
GROUP BY calendar.day, client
