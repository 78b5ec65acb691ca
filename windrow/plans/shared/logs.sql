-- One row per log, with its place, its readable time, its event time and its batch minimum.
placed_groups AS (
    SELECT batch_id, shard, cursor_pos, ingest_time, unnest(log_groups) AS log_group,
        (generate_subscripts(log_groups, 1) - 1)::INTEGER AS group_pos
    FROM log_batches
), placed_logs AS (
    SELECT * EXCLUDE (log_group), log_group.source_host AS source_host,
        unnest(log_group.logs).contents AS contents,
        (generate_subscripts(log_group.logs, 1) - 1)::INTEGER AS log_pos
    FROM placed_groups
), timed_logs AS (
    SELECT *, contents['uri'] AS uri, contents['request_time'] AS request_time,
        epoch(date_trunc('second', ingest_time))::BIGINT AS ingest_s,
        CASE WHEN regexp_full_match(request_time, '[+-]?[0-9]+')
            AND TRY_CAST(request_time AS BIGINT) BETWEEN -9999999999 AND 9999999999
        THEN TRY_CAST(request_time AS BIGINT) END AS request_s
    FROM placed_logs
), logs AS (
    SELECT *,
        CASE WHEN request_s > 0 THEN request_s
            WHEN request_time IS NULL OR request_s <= 0 THEN ingest_s END AS event_s,
        min(CASE WHEN log_pos = 0 THEN request_s END) OVER (PARTITION BY batch_id) AS batch_min_s
    FROM timed_logs
)
