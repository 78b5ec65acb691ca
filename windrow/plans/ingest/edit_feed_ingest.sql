WITH {{feed_lines}}
SELECT line_id, outcome, user_name, byte_diff, edit_time FROM feed_lines
