WITH {{first_receipts}}
SELECT edit_id, received_at, edit_time, user_name, title, byte_diff FROM first_receipts
