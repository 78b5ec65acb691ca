WITH {{watermarked_hits}}, raised AS (
    SELECT batch_id, shard, ingest_s,
        floor(offer_s / 60)::BIGINT AS new_minute, floor(watermark_s / 60)::BIGINT AS old_minute
    FROM watermarked_hits
    WHERE offer_s IS NOT NULL
)
SELECT batch_id, shard, make_timestamp(new_minute * 60000000) AS closed_until,
    new_minute - old_minute AS windows_closed, ingest_s - new_minute * 60 AS wait_seconds
FROM raised
WHERE old_minute IS NULL OR new_minute > old_minute
