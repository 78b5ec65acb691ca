WITH {{logs}}, steps AS (
    SELECT *, lag(if(request_s > 0, request_s, NULL) IGNORE NULLS) OVER (
        PARTITION BY batch_id, group_pos ORDER BY log_pos
    ) - if(request_s > 0, request_s, NULL) AS fall
    FROM logs
), per_group AS (
    SELECT source_host, greatest(max(fall), 0) AS step_back,
        bool_or(log_pos = 0 AND coalesce(request_s, 0) <= 0) AS untimed_first
    FROM steps
    GROUP BY batch_id, group_pos, source_host
)
SELECT source_host, count(*) AS n_groups, count(*) FILTER (step_back > 0) AS unordered_groups,
    count(*) FILTER (untimed_first) AS untimed_first_groups, max(step_back) AS max_step_back
FROM per_group
GROUP BY source_host
