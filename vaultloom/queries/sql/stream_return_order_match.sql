SELECT DISTINCT return_id, order_id, return_date, order_date, (return_date - order_date)::INT AS days_to_return
FROM return_extracts JOIN order_extracts USING (order_id)
WHERE return_id IS NOT NULL AND return_date - order_date BETWEEN 0 AND 30
