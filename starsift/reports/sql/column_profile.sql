WITH cells AS (
    SELECT column_name, value,
           CASE column_name WHEN 'star_rating' THEN rating IS NULL WHEN 'helpful_votes' THEN helpful IS NULL
                            WHEN 'total_votes' THEN total IS NULL WHEN 'review_date' THEN day IS NULL END AS unreadable
    FROM {parsed_reviews} UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (rating, helpful, total, day))))
), commonest AS (
    SELECT column_name, value AS top_value, count(*) AS top_count
    FROM cells
    WHERE value IS NOT NULL
    GROUP BY column_name, value
    QUALIFY row_number() OVER (PARTITION BY column_name ORDER BY top_count DESC, value) = 1
), counts AS (
    SELECT column_name, count(*) - count(value) AS nulls, count(DISTINCT value) AS distinct_values,
           count(value) FILTER (unreadable) AS unreadable_values, max(length(value))::INT AS max_length
    FROM cells
    GROUP BY column_name
)
SELECT column_name, coalesce(nulls, 0) AS null_count, coalesce(distinct_values, 0) AS distinct_count,
       CASE WHEN column_name IN ('star_rating', 'helpful_votes', 'total_votes', 'review_date')
            THEN coalesce(unreadable_values, 0) END AS unreadable_count,
       max_length, top_value, top_count
FROM (DESCRIBE reviews)
LEFT JOIN counts USING (column_name)
LEFT JOIN commonest USING (column_name)
