-- Each edit once, as first received, with the time that it counts at.
first_receipts AS (
    SELECT *, coalesce(edit_time, received_at) AS event_time, byte_diff::BIGINT AS diff
    FROM page_edits QUALIFY row_number() OVER (PARTITION BY edit_id ORDER BY received_at) = 1
)
