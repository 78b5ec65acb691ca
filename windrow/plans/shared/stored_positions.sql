-- The positions of the access-log job's consumer group.
stored_positions AS (
    SELECT shard, cursor_pos AS stored_pos
    FROM consumer_checkpoints WHERE consumer_group = 'log-analysis'
)
