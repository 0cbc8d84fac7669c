SELECT file_id, line_no, business_key AS customer_id, 'REDACTED' AS customer_name, sha256(cells['Email']) AS email,
       cells['JoinDate']::DATE AS join_date, cells['LoyaltyTier'] AS loyalty_tier, cells['LoyaltyPoints'] AS loyalty_points
FROM judged_lines
WHERE source_name = 'customer' AND problem IS NULL
