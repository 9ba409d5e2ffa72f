SELECT *
FROM {drop_incomplete}
WHERE star_rating BETWEEN 1 AND 5
