SELECT mbr_no, d.mac, msgid, rssi, payload, reading_time, received_at
FROM stored_devices d LEFT JOIN sensor_objects USING (value) JOIN stored_rows USING (mbr_no)
WHERE store_name = 'ble_store'
