WITH RECURSIVE connected(customer_id, member) AS (
    SELECT customer_id, customer_id FROM customers
    UNION SELECT customer_id, other FROM connected JOIN neighbours ON one = member
)
SELECT customer_id, min(member) AS master_id, count(*) AS group_size
FROM connected
GROUP BY customer_id
