SELECT raw_count, valid_count, raw_count - valid_count AS removed_count
FROM (SELECT (SELECT count(*) FROM reviews) AS raw_count, (SELECT count(*) FROM {valid_reviews}) AS valid_count)
