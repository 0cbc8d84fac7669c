-- Terms that the statements in this folder share.
WITH
masked_customers AS (
    SELECT * REPLACE ('REDACTED' AS customer_name, sha256(email) AS email) FROM customer_extracts
),
-- The rows of all four sources, each with its own business key and its other values as one text.
delivered AS (
    SELECT 'customer' AS record_source, customer_id AS business_key, json_array(email, join_date)::VARCHAR AS masked_values,
           json_array(customer_name, email, join_date)::VARCHAR AS clear_values, *
    FROM customer_extracts
    UNION ALL BY NAME
    SELECT 'productCatalog' AS record_source, product_id AS business_key,
           json_array(product_name, category, price + 0)::VARCHAR AS masked_values, masked_values AS clear_values, *
    FROM product_extracts
    UNION ALL BY NAME
    SELECT 'salesOrder' AS record_source, order_id AS business_key,
           json_array(customer_id, product_id, order_date, quantity)::VARCHAR AS masked_values,
           masked_values AS clear_values, *
    FROM order_extracts
    UNION ALL BY NAME
    SELECT 'returnsRefunds' AS record_source, return_id AS business_key,
           json_array(order_id, product_id, customer_id, return_date, refund_amount + 0, reason)::VARCHAR AS masked_values,
           masked_values AS clear_values, *
    FROM return_extracts
),

-- The row that counts for each key in each load.
counted_customers AS (
    FROM masked_customers WHERE customer_id IS NOT NULL
    QUALIFY row_id = max(row_id) OVER (PARTITION BY customer_id, load_ts)
),
counted_products AS (
    FROM product_extracts WHERE product_id IS NOT NULL
    QUALIFY row_id = max(row_id) OVER (PARTITION BY product_id, load_ts)
),
counted_orders AS (
    FROM order_extracts WHERE order_id IS NOT NULL
    QUALIFY row_id = max(row_id) OVER (PARTITION BY order_id, load_ts)
),
counted_returns AS (
    FROM return_extracts WHERE return_id IS NOT NULL
    QUALIFY row_id = max(row_id) OVER (PARTITION BY return_id, load_ts)
),

-- The counted rows that are a key's first or differ from the one before.
customer_versions AS (
    FROM counted_customers
    QUALIFY (email, join_date) IS DISTINCT FROM lag((email, join_date)) OVER (PARTITION BY customer_id ORDER BY load_ts)
),
product_versions AS (
    FROM counted_products
    QUALIFY (product_name, category, price)
        IS DISTINCT FROM lag((product_name, category, price)) OVER (PARTITION BY product_id ORDER BY load_ts)
),
order_versions AS (
    FROM counted_orders
    QUALIFY (customer_id, product_id, order_date, quantity)
        IS DISTINCT FROM lag((customer_id, product_id, order_date, quantity)) OVER (PARTITION BY order_id ORDER BY load_ts)
),
return_versions AS (
    FROM counted_returns
    QUALIFY (order_id, product_id, customer_id, return_date, refund_amount, reason)
        IS DISTINCT FROM lag((order_id, product_id, customer_id, return_date, refund_amount, reason))
            OVER (PARTITION BY return_id ORDER BY load_ts)
),

-- Each key's latest row.
customers AS (FROM counted_customers QUALIFY load_ts = max(load_ts) OVER (PARTITION BY customer_id)),
products AS (FROM counted_products QUALIFY load_ts = max(load_ts) OVER (PARTITION BY product_id)),
shop_orders AS (FROM counted_orders QUALIFY load_ts = max(load_ts) OVER (PARTITION BY order_id)),
shop_returns AS (FROM counted_returns QUALIFY load_ts = max(load_ts) OVER (PARTITION BY return_id)),
sales AS (
    SELECT o.*, date_trunc('month', order_date)::DATE AS order_month, p.product_id IS NOT NULL AS is_known_product,
           product_name, category, quantity * price AS amount
    FROM shop_orders o LEFT JOIN products p ON o.product_id = p.product_id
),

-- Links, and the current facts that they make.
order_links AS (
    SELECT order_id, customer_id, product_id, min(load_ts) AS load_ts
    FROM order_extracts WHERE order_id IS NOT NULL GROUP BY ALL
),
return_links AS (
    SELECT return_id, order_id, customer_id, product_id, min(load_ts) AS load_ts
    FROM return_extracts WHERE return_id IS NOT NULL GROUP BY ALL
),
order_facts AS (
    SELECT l.order_id, l.customer_id, l.product_id, order_date, quantity, customer_name, email, category, price,
           l.load_ts AS link_load_ts
    FROM order_links l
    JOIN shop_orders o ON o.order_id = l.order_id
    JOIN customers c ON c.customer_id = l.customer_id
    JOIN products p ON p.product_id = l.product_id
),
return_facts AS (
    SELECT l.return_id, l.order_id, l.customer_id, l.product_id, return_date, refund_amount, reason, order_date,
           quantity, customer_name, email, category, price, l.load_ts AS link_load_ts
    FROM return_links l
    JOIN shop_returns r ON r.return_id = l.return_id
    JOIN shop_orders o ON o.order_id = l.order_id
    JOIN customers c ON c.customer_id = l.customer_id
    JOIN products p ON p.product_id = l.product_id
),

-- Accounts that have had the same address.
addresses AS (
    SELECT DISTINCT customer_id,
           translate(trim(email, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS address
    FROM customer_extracts WHERE customer_id IS NOT NULL AND trim(email, ' ') <> ''
),
neighbours AS (
    SELECT DISTINCT a.customer_id AS one, b.customer_id AS other FROM addresses a JOIN addresses b USING (address)
),

-- CSV files, their lines and their cells.
declared(source_name, column_name, declared_type, declared_no) AS (
    VALUES ('customer', 'CustomerID', 'string', 1), ('customer', 'CustomerName', 'string', 2),
           ('customer', 'Email', 'string', 3), ('customer', 'JoinDate', 'date', 4),
           ('productCatalog', 'ProductID', 'string', 1), ('productCatalog', 'ProductName', 'string', 2),
           ('productCatalog', 'Category', 'string', 3), ('productCatalog', 'Price', 'double', 4),
           ('salesOrder', 'OrderID', 'string', 1), ('salesOrder', 'CustomerID', 'string', 2),
           ('salesOrder', 'ProductID', 'string', 3), ('salesOrder', 'OrderDate', 'date', 4),
           ('salesOrder', 'Quantity', 'int', 5),
           ('returnsRefunds', 'ReturnID', 'string', 1), ('returnsRefunds', 'OrderID', 'string', 2),
           ('returnsRefunds', 'ProductID', 'string', 3), ('returnsRefunds', 'CustomerID', 'string', 4),
           ('returnsRefunds', 'ReturnDate', 'date', 5), ('returnsRefunds', 'RefundAmount', 'double', 6),
           ('returnsRefunds', 'Reason', 'string', 7)
),
csv_files AS (
    SELECT file_id, source_name, load_ts,
           string_split_regex(nullif(regexp_replace(file_text, '^\x{FEFF}', ''), ''), '\r?\n') AS lines,
           string_split(lines[1], ',') AS header
    FROM extract_files WHERE source_name IN (SELECT source_name FROM declared)
),
csv_lines AS (
    SELECT *, regexp_full_match(line, '("([^"]|"")*"|[^",]*)(,("([^"]|"")*"|[^",]*))*') AS is_record,
           regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^",]*)', 1) AS fields
    FROM (SELECT * EXCLUDE (lines), unnest(lines) AS line, generate_subscripts(lines, 1)::INT AS line_no FROM csv_files)
    WHERE line_no > 1 AND line <> ''
),
csv_cells AS (
    SELECT * EXCLUDE (field),
           nullif(CASE WHEN field LIKE '"%' THEN replace(field[2:-2], '""', '"') ELSE field END, '') AS cell,
           regexp_full_match(cell, '-?[0-9]+') AND try_cast(cell AS INT) IS NOT NULL AS fits_int,
           regexp_full_match(cell, '-?[0-9]+(\.[0-9]+)?') AS fits_double,
           regexp_full_match(cell, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND cell >= '0001'
               AND try_cast(cell AS DATE) IS NOT NULL AS fits_date
    FROM (
        SELECT file_id, source_name, line_no, header, unnest(fields) AS field, unnest(header) AS column_name,
               generate_subscripts(header, 1)::INT AS column_no
        FROM csv_lines WHERE is_record AND len(fields) = len(header)
    )
),
csv_records AS (
    SELECT file_id, line_no, map(list(column_name ORDER BY column_no), list(cell ORDER BY column_no)) AS cells,
           min_by(column_name, declared_no) FILTER (
               NOT CASE declared_type WHEN 'int' THEN fits_int WHEN 'double' THEN fits_double WHEN 'date' THEN fits_date END
               AND cell IS NOT NULL
           ) AS misfit
    FROM csv_cells LEFT JOIN declared USING (source_name, column_name)
    WHERE column_no = list_position(header, column_name)
    GROUP BY file_id, line_no
),
judged_lines AS (
    SELECT file_id, line_no, source_name, load_ts, cells, cells[k.column_name] AS business_key,
           CASE WHEN NOT is_record THEN 'bad_quoting' WHEN cells IS NULL THEN 'field_count'
                WHEN misfit IS NOT NULL THEN 'bad_value' WHEN business_key IS NULL THEN 'null_key' END AS problem,
           CASE problem WHEN 'bad_value' THEN misfit WHEN 'null_key' THEN k.column_name END AS problem_column
    FROM csv_lines LEFT JOIN csv_records USING (file_id, line_no) JOIN declared k USING (source_name)
    WHERE k.declared_no = 1
)
