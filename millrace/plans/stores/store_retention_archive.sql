SELECT mbr_no, if(received_at < TIMESTAMP '2024-02-15', 'archive', 'live') AS tier, received_at::DATE AS received_day,
       value, receivedtime
FROM stored_rows WHERE store_name = 'plc_store'
