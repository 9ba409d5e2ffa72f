WITH valid AS {valid_reviews}, findings AS (
    SELECT 'helpful_exceeds_total' AS issue, count(*) AS review_count, count(DISTINCT product_id) AS product_count
    FROM valid WHERE helpful_votes > total_votes
    UNION ALL
    SELECT 'negative_votes', count(*), count(DISTINCT product_id) FROM valid WHERE least(helpful_votes, total_votes) < 0
    UNION ALL
    SELECT 'votes_defaulted', count(*), count(DISTINCT product_id) FROM valid WHERE votes_defaulted
    UNION ALL
    SELECT 'unknown_verified_flag', count(*), count(DISTINCT product_id)
    FROM valid WHERE coalesce(verified_purchase, '') NOT IN ('Y', 'N')
    UNION ALL
    SELECT 'missing_customer', count(*), count(DISTINCT product_id) FROM valid WHERE customer_id IS NULL
    UNION ALL
    SELECT 'missing_title', count(*), count(DISTINCT product_id) FROM valid WHERE product_title IS NULL
)
SELECT *, review_count / nullif((SELECT count(*) FROM valid), 0) AS review_share
FROM findings
