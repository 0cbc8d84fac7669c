SELECT product_id, load_ts AS active_since, product_name, category, price,
       (lead(load_ts) OVER versions IS NULL)::INT AS current_ver,
       lead(load_ts::DATE, 1, DATE '9999-12-31') OVER versions AS expiry_date
FROM product_versions
WINDOW versions AS (PARTITION BY product_id ORDER BY load_ts)
