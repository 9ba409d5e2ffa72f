-- The clean reviews with every further raw column. The ratio is rounded in whole numbers.
SELECT *, thousandths / 1000 AS helpfulness_ratio
FROM (
    SELECT * EXCLUDE (rating, helpful, total, day)
             REPLACE (rating AS star_rating, coalesce(helpful, 0) AS helpful_votes,
                      coalesce(total, 0) AS total_votes, day AS review_date),
           CASE WHEN total > 0
                THEN coalesce(sign(helpful) * ((2000 * abs(helpful::BIGINT) + total) // (2 * total::BIGINT)), 0)
           END AS thousandths,
           CASE WHEN rating >= 4 THEN 'Positive' WHEN rating = 3 THEN 'Neutral' ELSE 'Negative' END AS sentiment_label,
           helpful IS NULL OR total IS NULL AS votes_defaulted,
           year(day)::INT AS review_year,
           printf('%04d-%02d', year(day), month(day)) AS year_month
    FROM {parsed_reviews}
    WHERE review_id IS NOT NULL AND product_id IS NOT NULL AND day IS NOT NULL AND rating BETWEEN 1 AND 5
)
