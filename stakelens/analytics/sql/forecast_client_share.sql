WITH daily AS (
    SELECT day - DATE '2022-11-15' AS x, histogram(client) AS counts, count(*) AS blocks
    FROM ${distinct_blocks}
    GROUP BY day
), points AS (
    SELECT x, client, coalesce(counts[client], 0) / blocks AS y
    FROM (SELECT *, unnest((SELECT list(DISTINCT client) FROM ${distinct_blocks})) AS client FROM daily)
)
SELECT client, count(*) AS days, if(days > 1, regr_slope(y, x), NULL) AS slope_per_day,
       avg(y) - slope_per_day * avg(x) AS share_now, share_now + 30 * slope_per_day AS share_in_30_days
FROM points
GROUP BY client
