SELECT sentiment_label, count(*) AS count,
       round((count(*) / sum(count(*)) OVER () * 100)::VARCHAR::DECIMAL(38, 20), 2)::DOUBLE AS percentage
FROM {valid_reviews}
GROUP BY sentiment_label
ORDER BY min(star_rating) DESC
