"""Statistical models of ratings, helpfulness, review text, customers and review volume."""
