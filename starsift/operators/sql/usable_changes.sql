SELECT * FROM {valid_upserts}
UNION ALL BY NAME
SELECT DISTINCT change_id, change_type, changed_at, received_at, review_id
FROM review_feed
WHERE change_type = 'delete' AND review_id IS NOT NULL
