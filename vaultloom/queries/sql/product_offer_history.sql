WITH offers AS (
    SELECT DISTINCT product_id, load_ts, product_name, category, price FROM product_extracts WHERE product_id IS NOT NULL
),
changed AS (
    SELECT product_id, load_ts, count(*) AS n_active, list_sort(list((product_name, category, price))) AS members
    FROM offers
    GROUP BY product_id, load_ts
    QUALIFY members IS DISTINCT FROM lag(members) OVER (PARTITION BY product_id ORDER BY load_ts)
)
SELECT offers.*, n_active, sha256(product_id) AS product_hk, 'productCatalog' AS record_source
FROM offers JOIN changed USING (product_id, load_ts)
