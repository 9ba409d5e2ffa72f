-- The trend is computed afresh as of the start and the end of every week, and the two are compared.
WITH versions AS (
    SELECT *, make_timestamp(epoch_us(received_at)) AS arrival
    FROM (SELECT * FROM {deduplicate_reviews} UNION ALL BY NAME SELECT * FROM {usable_changes})
), moments AS (
    SELECT week_start, unnest([0, 7]) AS days
    FROM (SELECT DISTINCT date_trunc('week', arrival)::DATE AS week_start FROM versions WHERE arrival IS NOT NULL)
), states AS (
    SELECT week_start, days = 7 AS is_after, star_rating,
           printf('%04d-%02d', year(review_date), month(review_date)) AS year_month
    FROM moments
    JOIN versions ON arrival IS NULL OR arrival < week_start + days
    QUALIFY row_number() OVER (
                PARTITION BY week_start, days, review_id ORDER BY changed_at DESC NULLS LAST, change_id DESC
            ) = 1
        AND change_type IS DISTINCT FROM 'delete'
)
SELECT week_start, year_month, count(*) FILTER (NOT is_after) AS previous_count, count(*) FILTER (is_after) AS review_count,
       round(avg(star_rating * 100) FILTER (is_after)) / 100 AS average_rating
FROM states
GROUP BY week_start, year_month
HAVING previous_count <> review_count OR sum(star_rating) FILTER (NOT is_after) <> sum(star_rating) FILTER (is_after)
