WITH {{hits}}
SELECT date_trunc('hour', ingest_time) AS hour_start, shard, count(*) AS logs,
    count(*) FILTER (verdict = 'bad_uri') AS bad_uri,
    count(*) FILTER (verdict = 'other_path') AS other_path,
    count(*) FILTER (verdict = 'no_key') AS no_key,
    count(*) FILTER (verdict = 'bad_key') AS bad_key,
    count(*) FILTER (verdict = 'bad_time') AS bad_time,
    count(*) FILTER (verdict = 'hit') AS hits
FROM judged
GROUP BY ALL
