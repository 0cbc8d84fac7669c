SELECT row_id, product_id, product_name, category, price, load_ts AS ingestion_time, 'productCatalog' AS record_source
FROM product_extracts
WHERE product_id IS NOT NULL AND load_ts = (SELECT max(load_ts) FROM product_extracts)
