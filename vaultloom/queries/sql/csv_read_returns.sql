SELECT file_id, line_no, business_key AS return_id, cells['OrderID'] AS order_id, cells['ProductID'] AS product_id,
       cells['CustomerID'] AS customer_id, cells['ReturnDate']::DATE AS return_date,
       cells['RefundAmount']::DOUBLE AS refund_amount, cells['Reason'] AS reason
FROM judged_lines
WHERE source_name = 'returnsRefunds' AND (problem IS NULL OR problem = 'null_key')
