WITH factors AS (
    SELECT sentiment_label, helpfulness_ratio, total_votes::BIGINT AS exposure,
           count(*) OVER (PARTITION BY product_id) AS popularity, coalesce(length(review_body), 0) AS length,
           max(review_date) OVER () - review_date AS age
    FROM {valid_reviews}
    QUALIFY total_votes >= 10
)
SELECT factor, CASE WHEN value = 0 THEN 0 ELSE 2 ** floor(log2(value)) END::BIGINT AS band_start, sentiment_label,
       count(*) AS review_count, avg(helpfulness_ratio) AS average_helpfulness
FROM factors UNPIVOT (value FOR factor IN (exposure, popularity, length, age))
GROUP BY ALL
