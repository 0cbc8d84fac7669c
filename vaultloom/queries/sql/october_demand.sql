WITH sold AS (
    SELECT category, order_date, sum(quantity) AS units FROM sales WHERE is_known_product AND quantity > 0 GROUP BY ALL
), categories AS (
    SELECT category, coalesce(sum(units) FILTER (order_date >= DATE '2025-10-01' - 28), 0) / 28 AS baseline_units
    FROM sold WHERE order_date < DATE '2025-10-01' GROUP BY ALL
)
SELECT k.category, forecast_date, coalesce(units, 0)::BIGINT AS actual_units, baseline_units
FROM (SELECT *, DATE '2025-10-01' + unnest(range(28))::INT AS forecast_date FROM categories) k
LEFT JOIN sold s ON s.category IS NOT DISTINCT FROM k.category AND order_date = forecast_date
