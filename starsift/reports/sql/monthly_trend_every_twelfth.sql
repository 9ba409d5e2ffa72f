SELECT (row_number() OVER (ORDER BY year_month) - 1)::INT AS position, *
FROM {monthly_review_trend}
QUALIFY position % 12 = 0
ORDER BY position
