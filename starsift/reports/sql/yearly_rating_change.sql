WITH valid AS {valid_reviews}, years AS (
    SELECT review_year, count(*) AS reviews, avg(star_rating) AS rating FROM valid GROUP BY ALL
), products AS (
    SELECT review_year, product_id, count(*) AS reviews, avg(star_rating) AS rating FROM valid GROUP BY ALL
), continuing AS (
    SELECT this.review_year, count(*) AS products, sum(this.reviews) AS reviews,
           sum((this.rating - before.rating) * this.reviews) / sum(this.reviews) AS change
    FROM products this
    JOIN products before ON before.product_id = this.product_id AND before.review_year = this.review_year - 1
    GROUP BY ALL
)
SELECT this.review_year, this.rating - before.rating AS rating_change,
       coalesce(continuing.products, 0) AS continuing_products,
       coalesce(continuing.reviews, 0) / this.reviews AS continuing_share, continuing.change AS like_for_like_change
FROM years this
JOIN years before ON before.review_year = this.review_year - 1
LEFT JOIN continuing ON continuing.review_year = this.review_year
