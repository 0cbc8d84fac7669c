WITH RECURSIVE reached(customer_id, subject_id, hops) USING KEY (customer_id) AS (
    SELECT customer_id, customer_id, 0
    FROM customers WHERE customer_id IN (SELECT customer_id FROM privacy_requests WHERE request_kind = 'delete')
    UNION ALL
    SELECT other, min(subject_id), min(hops) + 1
    FROM reached JOIN neighbours ON one = customer_id
    WHERE other NOT IN (SELECT customer_id FROM recurring.reached)
    GROUP BY other
)
SELECT * FROM reached
