WITH ratings AS (
    SELECT star_rating, count(*) AS review_count, count(*) FILTER (total_votes > 0) AS voted_count,
           (sum(total_votes) FILTER (total_votes > 0))::BIGINT AS votes_cast,
           sum(helpful_votes) FILTER (total_votes > 0) / votes_cast AS pooled_helpfulness,
           list(total_votes ORDER BY total_votes) FILTER (total_votes > 0) AS votes
    FROM {valid_reviews}
    GROUP BY star_rating
)
SELECT * EXCLUDE (votes), votes[(voted_count * 50 + 99) // 100] AS median_votes,
       votes[(voted_count * 90 + 99) // 100] AS p90_votes, votes[(voted_count * 99 + 99) // 100] AS p99_votes,
       votes[-1] AS max_votes
FROM ratings
