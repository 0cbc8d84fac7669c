SELECT category, order_month, (row_number() OVER (cell ORDER BY units DESC, product_id))::INT AS place, product_id,
       product_name, units, (sum(units) OVER cell)::BIGINT AS category_units
FROM (
    SELECT category, order_month, product_id, product_name, sum(quantity)::BIGINT AS units
    FROM sales WHERE is_known_product AND order_date IS NOT NULL AND quantity IS NOT NULL GROUP BY ALL
)
WINDOW cell AS (PARTITION BY category, order_month)
QUALIFY place <= 5
