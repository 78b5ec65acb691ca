WITH {{watermarked_hits}}, windows AS (
    SELECT window_start, count(*) AS backfill_hits, count(*) FILTER (late) AS late_hits,
        coalesce(max(window_end_s) <= (SELECT max(offer_s) FROM hits), false) AS closed,
        count(DISTINCT (path, key)) FILTER (late) AS short_documents
    FROM watermarked_hits
    GROUP BY window_start
)
SELECT window_start, backfill_hits, late_hits, closed,
    if(closed, backfill_hits - late_hits, 0) AS published_hits, short_documents
FROM windows
