WITH marked AS (
    SELECT *, epoch_us(changed_at) - lag(epoch_us(changed_at)) OVER (PARTITION BY customer_id ORDER BY changed_at, change_id)
              > 1800000000 AS after_pause
    FROM {valid_upserts}
    WHERE customer_id IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY customer_id ORDER BY changed_at, change_id) AS session
    FROM marked
)
SELECT customer_id, min(changed_at) AS session_start, max(changed_at) AS session_end, count(*) AS change_count,
       count(DISTINCT product_id) AS product_count, avg(star_rating) AS average_rating
FROM numbered
GROUP BY customer_id, session
