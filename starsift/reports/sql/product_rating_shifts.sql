WITH valid AS {valid_reviews},
splits AS (
    SELECT product_id, shift_date,
           count(*) FILTER (review_date < shift_date) AS before_count,
           count(*) FILTER (review_date >= shift_date) AS after_count,
           avg(star_rating) FILTER (review_date < shift_date) AS before_rating,
           avg(star_rating) FILTER (review_date >= shift_date) AS after_rating,
           var_pop(star_rating) * count(*) AS deviations
    FROM valid JOIN (SELECT DISTINCT product_id, review_date AS shift_date FROM valid) USING (product_id)
    GROUP BY ALL
)
SELECT * EXCLUDE (deviations, strength), strength / nullif(deviations, 0) AS explained_share
FROM (
    SELECT *, before_count * after_count / (before_count + after_count) * (before_rating - after_rating) ** 2 AS strength
    FROM splits
    WHERE least(before_count, after_count) >= 20
)
QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY round(strength, 10) DESC, shift_date) = 1
