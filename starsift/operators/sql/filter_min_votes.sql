SELECT *
FROM {clean_reviews}
WHERE total_votes >= 10
