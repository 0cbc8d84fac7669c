SELECT 'fact_orders' AS table_name, order_id, customer_id, product_id, order_date FROM order_facts
UNION ALL
SELECT 'link_order', order_id, customer_id, product_id, NULL FROM order_links
