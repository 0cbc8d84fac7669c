SELECT category, list(amount ORDER BY amount) AS amounts
FROM sales
WHERE isfinite(amount)
GROUP BY category
