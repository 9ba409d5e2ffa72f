SELECT *
FROM {clean_reviews}
QUALIFY row_number() OVER (
    PARTITION BY review_id
    ORDER BY review_date DESC, total_votes DESC, helpful_votes DESC, star_rating DESC, product_id DESC,
             customer_id DESC NULLS LAST, product_title DESC NULLS LAST, verified_purchase DESC NULLS LAST
) = 1
