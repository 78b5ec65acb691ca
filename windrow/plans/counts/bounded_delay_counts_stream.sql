-- The stored table is taken in one cycle, within which no hit is late.
WITH {{hits}}
SELECT window_start, path, key, count(*) AS count
FROM hits
WHERE window_end_s <= (SELECT max(event_s) - 120 FROM hits)
GROUP BY ALL
