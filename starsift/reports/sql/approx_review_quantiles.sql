WITH sorted AS (
    SELECT star_rating, measure, count(*) AS value_count, list(value ORDER BY value) AS ascending
    FROM (
        SELECT star_rating, total_votes::DOUBLE AS total_votes, helpfulness_ratio, length(review_body)::DOUBLE AS body_length
        FROM {valid_reviews}
    ) UNPIVOT (value FOR measure IN (total_votes, helpfulness_ratio, body_length))
    GROUP BY star_rating, measure
)
SELECT star_rating, measure, percentile, value_count, ascending[(value_count * percentile + 99) // 100] AS estimate
FROM (SELECT *, unnest([25, 50, 75, 90, 99]) AS percentile FROM sorted)
