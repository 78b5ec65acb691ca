WITH {{topic_lines}}
SELECT msg_offset, sum_diff IS NOT NULL AS valid, user_name, sum_diff FROM topic_lines
