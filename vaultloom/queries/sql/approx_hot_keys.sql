SELECT column_name, key_value, count(*) AS approx_rows, (SELECT count(*) FROM order_extracts) AS total_rows
FROM order_extracts UNPIVOT (key_value FOR column_name IN (customer_id, product_id))
GROUP BY column_name, key_value
HAVING count(*) * 100 >= (SELECT count(*) FROM order_extracts)
