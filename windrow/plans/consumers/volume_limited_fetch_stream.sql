WITH {{logs}}, group_figures AS (
    SELECT batch_id, group_pos, count(*) AS n_logs, min(request_s) FILTER (log_pos = 0) AS first_s
    FROM logs GROUP BY ALL
), numbered AS (
    SELECT shard, batch_id, group_pos,
        row_number() OVER (PARTITION BY shard ORDER BY batch_id, group_pos) - 1 AS place
    FROM placed_groups
)
SELECT shard, place // 100 + 1 AS fetch_no, arg_min(batch_id, place) AS first_batch_id,
    arg_min(group_pos, place) AS first_group_pos, count(*)::INTEGER AS n_groups,
    coalesce(sum(n_logs), 0)::BIGINT AS logs, min(first_s) * 1000 AS batch_min_ms
FROM numbered LEFT JOIN group_figures USING (batch_id, group_pos)
GROUP BY shard, fetch_no
