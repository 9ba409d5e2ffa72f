WITH RECURSIVE valid AS {valid_reviews}, listings AS (
    SELECT DISTINCT product_id, product_parent FROM valid
), reachable AS (
    SELECT product_id, product_id AS relative FROM listings
    UNION
    SELECT reachable.product_id, sibling.product_id
    FROM reachable
    JOIN listings ON listings.product_id = reachable.relative
    JOIN listings sibling ON sibling.product_parent = listings.product_parent
), members AS (
    SELECT product_id, min(relative) AS family_id FROM reachable GROUP BY product_id
), families AS (
    SELECT family_id, count(DISTINCT product_id) AS family_size, count(*) AS family_review_count,
           avg(star_rating) AS family_rating
    FROM members
    JOIN valid USING (product_id)
    GROUP BY family_id
)
SELECT * FROM members JOIN families USING (family_id)
