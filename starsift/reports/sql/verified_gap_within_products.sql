WITH gaps AS (
    SELECT review_year, product_id,
           count(*) FILTER (verified_purchase = 'Y') AS y, count(*) FILTER (verified_purchase = 'N') AS n,
           avg(star_rating) FILTER (verified_purchase = 'Y') - avg(star_rating) FILTER (verified_purchase = 'N') AS gap
    FROM {valid_reviews}
    GROUP BY review_year, ROLLUP (product_id)
    HAVING y > 0 AND n > 0
)
SELECT review_year, max(gap) FILTER (product_id IS NULL) AS raw_gap, count(product_id) AS matched_products,
       sum(gap * y * n / (y + n)) FILTER (product_id IS NOT NULL)
           / sum(y * n / (y + n)) FILTER (product_id IS NOT NULL) AS within_gap
FROM gaps
GROUP BY review_year
