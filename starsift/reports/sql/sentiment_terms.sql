WITH occurrences AS (
    SELECT sentiment_label,
           unnest(list_distinct(regexp_extract_all(replace(lower(review_body), '<br />', ' '), '\pL+'))) AS word
    FROM {valid_reviews}
), shares AS (
    SELECT sentiment_label, word, count(*) AS label_reviews,
           (sum(count(*)) OVER (PARTITION BY word))::BIGINT AS word_reviews, label_reviews / word_reviews AS label_share
    FROM occurrences
    GROUP BY sentiment_label, word
)
SELECT sentiment_label,
       (row_number() OVER (PARTITION BY sentiment_label ORDER BY label_share DESC, label_reviews DESC, word))::INT AS position,
       word, label_reviews, word_reviews, label_share
FROM shares
WHERE word_reviews >= 20
QUALIFY position <= 20
