SELECT * REPLACE (coalesce(helpful_votes, 0) AS helpful_votes, coalesce(total_votes, 0) AS total_votes)
FROM {filter_rating}
