SELECT customer_id, review_id, product_id, product_title, star_rating, helpful_votes, total_votes,
       verified_purchase, review_date, helpfulness_ratio, sentiment_label, change_id AS last_change_id
FROM (SELECT * FROM {deduplicate_reviews} UNION ALL BY NAME SELECT * FROM {usable_changes})
QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY changed_at DESC NULLS LAST, change_id DESC) = 1
    AND change_type IS DISTINCT FROM 'delete'
