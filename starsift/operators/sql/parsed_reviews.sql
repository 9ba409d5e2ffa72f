-- Every raw row beside its rating, votes and date as numbers and a date, null where unreadable.
SELECT * EXCLUDE (parts),
       CASE WHEN regexp_full_match(star_rating, '[\s\v]*[+-]?\d+[\s\v]*')
            THEN try_cast(regexp_extract(star_rating, '[+-]?\d+') AS INT) END AS rating,
       CASE WHEN regexp_full_match(helpful_votes, '[\s\v]*[+-]?\d+[\s\v]*')
            THEN try_cast(regexp_extract(helpful_votes, '[+-]?\d+') AS INT) END AS helpful,
       CASE WHEN regexp_full_match(total_votes, '[\s\v]*[+-]?\d+[\s\v]*')
            THEN try_cast(regexp_extract(total_votes, '[+-]?\d+') AS INT) END AS total,
       CASE WHEN parts.y NOT IN ('', '0000')
            THEN try_cast(concat_ws('-', parts.y, coalesce(nullif(parts.m, ''), '1'),
                                    coalesce(nullif(parts.d, ''), '1')) AS DATE) END AS day
FROM (
    SELECT *,
           regexp_extract(review_date, '(?s)^[\s\v]*(\d{4})(?:-(\d\d?)(?:-(\d\d?)(?:[ T].*)?)?)?[\s\v]*$',
                          ['y', 'm', 'd']) AS parts
    FROM reviews
)
