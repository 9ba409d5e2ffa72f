SELECT window_start, (row_number() OVER (PARTITION BY window_start ORDER BY count(*) DESC, product_id))::INT AS position,
       product_id, count(*) AS change_count, avg(star_rating) AS average_rating
FROM (SELECT *, change_day - unnest(range(7))::INT AS window_start FROM {valid_upserts})
GROUP BY window_start, product_id
QUALIFY position <= 20
