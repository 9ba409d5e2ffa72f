WITH series AS (
    SELECT year(review_date) AS y, month(review_date)::INT AS m,
           unnest(['volume', 'rating']) AS metric, unnest([count(*), sum(star_rating) / count(*)]) AS value
    FROM {valid_reviews}
    GROUP BY 1, 2
), variances AS (
    SELECT metric, m, (sum(t) * (sum(t) - 1) * (2 * sum(t) + 5) - sum(t * (t - 1) * (2 * t + 5))) / 18 AS variance
    FROM (SELECT metric, m, count(*) AS t FROM series GROUP BY metric, m, value)
    GROUP BY ALL
), tests AS (
    SELECT metric, calendar_month, count(*) AS pair_count, sum(sign(slope))::BIGINT AS kendall_s,
           median(slope) AS median_slope
    FROM (
        SELECT a.metric, unnest([a.m, 0]) AS calendar_month, (b.value - a.value) / (b.y - a.y) AS slope
        FROM series a JOIN series b ON a.metric = b.metric AND a.m = b.m AND a.y < b.y
    )
    GROUP BY ALL
)
SELECT t.*, (kendall_s - sign(kendall_s)) / sqrt(nullif(sum(variance), 0)) AS z_score
FROM tests t JOIN variances v ON t.metric = v.metric AND calendar_month IN (0, m)
GROUP BY t.metric, calendar_month, pair_count, kendall_s, median_slope
