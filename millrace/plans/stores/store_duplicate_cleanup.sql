SELECT store_name, min(mbr_no) AS mbr_no, mac, value, receivedtime, count(*) - 1 AS removed
FROM stored_rows WHERE received_at IS NOT NULL GROUP BY ALL
UNION ALL
SELECT store_name, mbr_no, mac, value, receivedtime, 0 FROM stored_rows WHERE received_at IS NULL
