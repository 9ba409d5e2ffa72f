SELECT product_id, count(*) AS review_count, round(avg(star_rating * 100)) / 100 AS average_rating,
       sum(helpful_votes)::BIGINT AS total_helpful_votes
FROM (
    SELECT * FROM {usable_changes}
    QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY changed_at DESC, change_id DESC) = 1 AND change_type = 'upsert'
)
GROUP BY product_id
