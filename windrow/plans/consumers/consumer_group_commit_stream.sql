WITH {{hits}}, {{stored_positions}}, taken AS (
    SELECT batch_id, shard, cursor_pos
    FROM log_batches LEFT JOIN stored_positions USING (shard)
    WHERE stored_pos IS NULL OR cursor_pos >= stored_pos
), fates AS (
    SELECT batch_id,
        CASE WHEN window_end_s <= max(offer_s) OVER earlier THEN 'late'
            WHEN window_end_s <= max(offer_s) OVER () THEN 'published'
            ELSE 'open' END AS fate
    FROM hits SEMI JOIN taken USING (batch_id)
    WINDOW earlier AS (
        ORDER BY batch_id, group_pos, log_pos ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )
), per_shard AS (
    SELECT 'log-analysis' AS consumer_group, shard, max(cursor_pos) + 1 AS reached,
        count(DISTINCT batch_id) AS n_batches, count(*) FILTER (fate = 'late') AS n_late,
        count(*) FILTER (fate = 'published') AS n_published,
        count(*) FILTER (fate = 'open') AS n_open
    FROM taken LEFT JOIN fates USING (batch_id)
    GROUP BY shard
)
SELECT consumer_group, shard, cursor_pos AS old_cursor, coalesce(reached, cursor_pos) AS new_cursor,
    coalesce(n_batches, 0) AS batches, coalesce(n_late, 0) AS late_hits,
    coalesce(n_published, 0) AS published_hits, coalesce(n_open, 0) AS open_hits
FROM consumer_checkpoints FULL JOIN per_shard USING (consumer_group, shard)
