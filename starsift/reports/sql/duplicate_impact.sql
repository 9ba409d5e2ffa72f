WITH clean AS {clean_reviews}, current AS {deduplicate_reviews}, opinions AS (
    SELECT * FROM current
    QUALIFY customer_id IS NULL
         OR row_number() OVER (PARTITION BY customer_id, product_id ORDER BY review_date DESC, review_id DESC) = 1
), counts AS (
    SELECT star_rating, count(*) AS review_count,
           (SELECT count(*) FROM (SELECT DISTINCT * FROM clean) d WHERE d.star_rating = c.star_rating) AS distinct_row_count,
           (SELECT count(*) FROM current d WHERE d.star_rating = c.star_rating) AS deduplicated_count,
           (SELECT count(*) FROM opinions d WHERE d.star_rating = c.star_rating) AS opinion_count
    FROM clean c
    GROUP BY star_rating
)
SELECT *, review_count / sum(review_count) OVER () AS raw_share,
       deduplicated_count / sum(deduplicated_count) OVER () AS deduplicated_share
FROM counts
