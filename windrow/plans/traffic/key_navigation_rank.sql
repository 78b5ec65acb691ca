WITH RECURSIVE {{hits}}, moves AS MATERIALIZED (
    SELECT lag(key) OVER visit AS source, key AS target
    FROM hits
    WHERE client_ip IS NOT NULL
    WINDOW visit AS (PARTITION BY client_ip ORDER BY event_s, batch_id, group_pos, log_pos)
    QUALIFY source <> target AND event_s - lag(event_s) OVER visit <= 1800
), nodes AS MATERIALIZED (
    SELECT key, sum(sent) AS moves_out, sum(1 - sent)::BIGINT AS moves_in, count(*) OVER () AS n
    FROM (SELECT source AS key, 1 AS sent FROM moves UNION ALL SELECT target, 0 FROM moves)
    GROUP BY key
), ranks (iteration, key, score) AS (
    SELECT 0, key, 1 / n FROM nodes
    UNION ALL
    SELECT iteration + 1, key, 0.15 / n + 0.85 * (
        coalesce(received, 0) + sum(if(moves_out = 0, score, 0)) OVER () / n
    )
    FROM ranks
    JOIN nodes USING (key)
    LEFT JOIN (
        SELECT target AS key, sum(score / moves_out) AS received
        FROM ranks JOIN nodes USING (key) JOIN moves ON source = key
        GROUP BY target
    ) USING (key)
    WHERE iteration < 20
)
SELECT key, score, moves_in FROM ranks JOIN nodes USING (key) WHERE iteration = 20
