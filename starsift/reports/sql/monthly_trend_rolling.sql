WITH months AS (
    SELECT year(review_date) * 12 + month(review_date) - 1 AS month, count(*) AS reviews, sum(star_rating) AS stars
    FROM {valid_reviews}
    GROUP BY ALL
), calendar AS (
    SELECT unnest(generate_series(min(month), max(month))) AS month FROM months
)
SELECT printf('%04d-%02d', month // 12, month % 12 + 1) AS year_month, coalesce(reviews, 0) AS review_count,
       stars / reviews AS average_rating, coalesce(sum(reviews) OVER last_year, 0)::BIGINT AS rolling_count,
       sum(stars) OVER last_year / sum(reviews) OVER last_year AS rolling_rating,
       review_count / lag(reviews, 12) OVER (ORDER BY month) AS volume_growth
FROM calendar
LEFT JOIN months USING (month)
WINDOW last_year AS (ORDER BY month RANGE 11 PRECEDING)
ORDER BY month
