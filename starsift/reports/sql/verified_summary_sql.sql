SELECT * EXCLUDE (positive_review_percent)
FROM {verified_purchase_analysis}
ORDER BY verified_purchase NULLS FIRST
