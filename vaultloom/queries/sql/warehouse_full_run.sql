WITH newest AS (
    FROM judged_lines WHERE problem IS NULL
    QUALIFY row_number() OVER (PARTITION BY source_name, business_key ORDER BY load_ts DESC, file_id DESC, line_no DESC) = 1
), triples AS (
    SELECT business_key AS order_id, cells['CustomerID'] AS customer_id, cells['ProductID'] AS product_id,
           min(load_ts) AS link_load_ts
    FROM judged_lines WHERE problem IS NULL AND source_name = 'salesOrder' GROUP BY ALL
)
SELECT order_id, customer_id, product_id, try_cast(o.cells['OrderDate'] AS DATE) AS order_date,
       try_cast(o.cells['Quantity'] AS INT) AS quantity, 'REDACTED' AS customer_name, sha256(c.cells['Email']) AS email,
       p.cells['Category'] AS category, try_cast(p.cells['Price'] AS DOUBLE) AS price, link_load_ts
FROM triples
JOIN newest o ON o.source_name = 'salesOrder' AND o.business_key = order_id
JOIN newest c ON c.source_name = 'customer' AND c.business_key = customer_id
JOIN newest p ON p.source_name = 'productCatalog' AND p.business_key = product_id
