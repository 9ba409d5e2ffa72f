SELECT review_id, (count(*) FILTER (change_type = 'upsert') OVER in_order)::INT AS version_no, change_id,
       changed_at AS valid_from, lead(changed_at) OVER in_order AS valid_to, lead(change_type) OVER in_order AS ended_by,
       star_rating, helpful_votes, total_votes
FROM {usable_changes}
WINDOW in_order AS (PARTITION BY review_id ORDER BY changed_at, change_id)
QUALIFY change_type = 'upsert'
