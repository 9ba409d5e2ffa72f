SELECT product_id, sentiment_label, count(*) OVER (PARTITION BY product_id, sentiment_label) AS candidate_count,
       review_id, star_rating, total_votes, helpfulness_ratio, review_date
FROM {deduplicate_reviews}
WHERE total_votes >= 10 AND helpful_votes BETWEEN 0 AND total_votes
QUALIFY row_number() OVER (
    PARTITION BY product_id, sentiment_label ORDER BY helpfulness_ratio DESC, total_votes DESC, review_id
) = 1
