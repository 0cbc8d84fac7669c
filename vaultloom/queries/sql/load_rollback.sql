SELECT product_id, load_ts AS active_since, product_name, category, price,
       (lead(load_ts) OVER versions IS NULL)::INT AS current_ver,
       lead(load_ts::DATE, 1, DATE '9999-12-31') OVER versions AS expiry_date
FROM (
    FROM counted_products WHERE load_ts <> TIMESTAMP '2025-11-10 02:00:00'
    QUALIFY (product_name, category, price)
        IS DISTINCT FROM lag((product_name, category, price)) OVER (PARTITION BY product_id ORDER BY load_ts)
)
WINDOW versions AS (PARTITION BY product_id ORDER BY load_ts)
