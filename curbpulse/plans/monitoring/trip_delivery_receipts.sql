SELECT feed, row_no, status, msg_offset, arrived_at FROM receipts
