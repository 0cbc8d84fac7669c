SELECT product_id, load_ts, product_name, category, price
FROM (SELECT * REPLACE (if(load_ts < TIMESTAMP '2025-07-29', NULL, price) AS price) FROM counted_products)
QUALIFY (product_name, category, price)
    IS DISTINCT FROM lag((product_name, category, price)) OVER (PARTITION BY product_id ORDER BY load_ts)
