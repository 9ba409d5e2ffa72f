WITH bucketed AS {bucketed_reviews}, truth AS {top_products_full}, counts AS (
    SELECT bucket, product_id, product_title, count(*) AS reviews,
           row_number() OVER (PARTITION BY bucket ORDER BY count(*) DESC, product_id, product_title NULLS FIRST) AS place
    FROM bucketed
    GROUP BY bucket, product_id, product_title
)
SELECT number::INT AS bucket,
       (SELECT count(*) FROM bucketed WHERE bucketed.bucket = number) AS review_count,
       (SELECT avg(star_rating) FROM bucketed WHERE bucketed.bucket = number) AS average_rating,
       (count(*) FILTER (place <= 20 AND reviews >= 20))::INT AS top_overlap,
       max(abs(7 * coalesce(reviews, 0) - truth.review_count) / truth.review_count) AS max_count_error
FROM range(7) AS numbers (number)
LEFT JOIN truth ON true
LEFT JOIN counts ON counts.bucket = number AND counts.product_id = truth.product_id
                AND counts.product_title IS NOT DISTINCT FROM truth.product_title
GROUP BY number
