-- The hits, each with the watermark that the hits before it left.
{{hits}}, watermarked_hits AS (
    SELECT *, max(offer_s) OVER earlier AS watermark_s,
        coalesce(window_end_s <= max(offer_s) OVER earlier, false) AS late
    FROM hits
    WINDOW earlier AS (
        ORDER BY batch_id, group_pos, log_pos ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )
)
