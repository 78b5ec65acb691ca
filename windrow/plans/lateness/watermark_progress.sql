WITH {{hits}}, offers AS (
    SELECT batch_id, count(key) AS hits, max(offer_s) * 1000 AS offered_ms
    FROM log_batches LEFT JOIN hits USING (batch_id)
    GROUP BY batch_id
), running AS (
    SELECT *, max(offered_ms) OVER (ORDER BY batch_id) AS watermark_ms FROM offers
)
SELECT *, watermark_ms IS DISTINCT FROM lag(watermark_ms) OVER (ORDER BY batch_id) AS advanced
FROM running
