SELECT verified_purchase, count(*) AS review_count, round(avg(star_rating * 100)) / 100 AS average_rating,
       round(avg(thousandths)) / 1000 AS average_helpfulness,
       round((count(*) FILTER (star_rating >= 4) / count(*) * 100)::VARCHAR::DECIMAL(38, 20), 2)::DOUBLE
           AS positive_review_percent
FROM {valid_reviews}
GROUP BY verified_purchase
ORDER BY verified_purchase NULLS FIRST
