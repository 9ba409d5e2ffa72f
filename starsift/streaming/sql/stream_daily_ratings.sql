SELECT change_day, count(*) FILTER (NOT late) AS on_time_count, count(*) FILTER (late) AS late_count,
       avg(star_rating) FILTER (NOT late) AS average_rating, avg((star_rating >= 4)::INT) FILTER (NOT late) AS positive_share
FROM (SELECT *, epoch_us(received_at) - epoch_us(changed_at) > 86400000000 AS late FROM {valid_upserts})
GROUP BY change_day
