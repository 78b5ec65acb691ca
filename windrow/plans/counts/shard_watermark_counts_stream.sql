WITH {{hits}}, timely AS (
    SELECT * FROM hits
    QUALIFY coalesce(window_end_s > max(offer_s) OVER (
        PARTITION BY shard ORDER BY batch_id, group_pos, log_pos
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ), true)
)
SELECT window_start, path, key, count(*) AS count, count(DISTINCT shard)::INTEGER AS shards
FROM timely
GROUP BY ALL
