-- Each valid upsert of the feed once, cleaned.
WITH reviews AS (SELECT DISTINCT * FROM review_feed WHERE change_type = 'upsert')
SELECT *, make_timestamp(epoch_us(changed_at))::DATE AS change_day
FROM {valid_reviews}
