WITH numbers AS (
    SELECT review_id, product_id, verified_purchase, day,
           list_transform([star_rating, helpful_votes, total_votes], lambda text: try_cast(
               regexp_extract(text, '^[\s\v]*([+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?)[\s\v]*$', 1) AS DOUBLE
           )) AS value
    FROM {parsed_reviews}
)
SELECT review_id, product_id, value[1] AS star_rating, coalesce(value[2], 0) AS helpful_votes,
       coalesce(value[3], 0) AS total_votes, verified_purchase, day AS review_date,
       CASE WHEN total_votes > 0 THEN helpful_votes / total_votes END AS helpfulness_ratio
FROM numbers
WHERE review_id IS NOT NULL AND product_id IS NOT NULL AND day IS NOT NULL AND value[1] BETWEEN 1 AND 5
