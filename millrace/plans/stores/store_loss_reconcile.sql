SELECT *, if(stored_rows < expected_rows, 'lost', 'doubled') AS verdict
FROM (SELECT mac, receivedtime, count(*) AS expected_rows,
             (SELECT count(*) FROM stored_rows s WHERE s.mac = e.mac AND s.receive_text = e.receivedtime) AS stored_rows
      FROM entries e JOIN saved_offsets USING (topic, msg_partition)
      WHERE msg_offset < saved_offset AND receivedtime IS NOT NULL
      GROUP BY mac, receivedtime)
WHERE stored_rows <> expected_rows
