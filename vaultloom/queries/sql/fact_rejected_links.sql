SELECT link_name, return_id, order_id, customer_id, product_id,
       NOT EXISTS (FROM order_extracts o WHERE o.order_id = l.order_id) AS missing_order,
       NOT EXISTS (FROM customer_extracts c WHERE c.customer_id = l.customer_id) AS missing_customer,
       NOT EXISTS (FROM product_extracts p WHERE p.product_id = l.product_id) AS missing_product,
       load_ts
FROM (
    SELECT 'link_order' AS link_name, * FROM order_links ANTI JOIN order_facts USING (order_id, customer_id, product_id)
    UNION ALL BY NAME
    SELECT 'link_return' AS link_name, *
    FROM return_links ANTI JOIN return_facts USING (return_id, order_id, customer_id, product_id)
) l
