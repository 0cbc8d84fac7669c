SELECT product_id, load_ts, product_name, category, price, sha256(product_id) AS product_hk
FROM product_versions
