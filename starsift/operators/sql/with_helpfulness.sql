SELECT * EXCLUDE (sentiment_label)
FROM {clean_reviews}
