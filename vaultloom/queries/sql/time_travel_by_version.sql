SELECT product_id, load_ts, product_name, category, price, dense_rank() OVER (ORDER BY load_ts) - 1 AS table_version
FROM product_versions
QUALIFY table_version <= 3
