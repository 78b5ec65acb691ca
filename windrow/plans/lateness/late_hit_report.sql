WITH {{watermarked_hits}}
SELECT batch_id, group_pos, log_pos, shard, path, key, event_time,
    make_timestamp(watermark_s * 1000000) AS watermark, watermark_s - window_end_s AS seconds_late
FROM watermarked_hits
WHERE late
