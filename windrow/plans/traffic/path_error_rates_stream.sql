WITH {{hits}}
SELECT window_start, path, count(*) AS requests,
    count(*) FILTER (regexp_full_match(contents['status'], '5[0-9][0-9]')) AS errors,
    errors / requests AS error_rate
FROM judged
WHERE path IS NOT NULL AND event_s IS NOT NULL
GROUP BY window_start, path
