WITH ranked AS (
    SELECT product_category, star_rating, thousandths,
           rank() OVER (PARTITION BY product_category ORDER BY star_rating)
               + (count(*) OVER (PARTITION BY product_category, star_rating) - 1) / 2 AS rating_rank,
           rank() OVER (PARTITION BY product_category ORDER BY thousandths)
               + (count(*) OVER (PARTITION BY product_category, thousandths) - 1) / 2 AS ratio_rank
    FROM {valid_reviews}
    WHERE total_votes >= 10
), categories AS (
    SELECT product_category, count(*) AS review_count, corr(star_rating, thousandths) AS pearson,
           corr(rating_rank, ratio_rank) AS spearman,
           count(DISTINCT star_rating) > 1 AND count(DISTINCT thousandths) > 1 AS both_vary
    FROM ranked
    GROUP BY product_category
)
SELECT product_category, review_count, CASE WHEN both_vary THEN pearson END AS pearson,
       CASE WHEN both_vary THEN spearman END AS spearman
FROM categories
