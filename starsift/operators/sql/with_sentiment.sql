SELECT * EXCLUDE (helpfulness_ratio)
FROM {clean_reviews}
