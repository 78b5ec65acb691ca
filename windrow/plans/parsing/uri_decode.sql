WITH {{hits}}
SELECT batch_id, group_pos, log_pos, path, has_id, id_value, key FROM judged
