WITH {{hits}}
SELECT batch_id, group_pos, log_pos, shard, verdict AS reason, uri, request_time
FROM judged
WHERE verdict IN ('bad_uri', 'bad_key', 'bad_time')
