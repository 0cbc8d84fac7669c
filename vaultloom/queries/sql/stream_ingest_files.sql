SELECT file_id, line_no, business_key AS order_id, cells['CustomerID'] AS customer_id, cells['ProductID'] AS product_id,
       cells['OrderDate']::DATE AS order_date, cells['Quantity']::INT AS quantity, load_ts AS ingestion_time
FROM judged_lines
WHERE source_name = 'salesOrder' AND problem IS NULL
