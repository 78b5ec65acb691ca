WITH RECURSIVE {{first_receipts}}, links AS MATERIALIZED (
    SELECT edit_id, coalesce(diff, 0) AS diff,
        CASE WHEN parent_id < edit_id AND parent_id IN (SELECT edit_id FROM page_edits)
            THEN parent_id END AS link
    FROM first_receipts
), chains (edit_id, root_id, depth, chain_diff) AS (
    SELECT edit_id, edit_id, 0::BIGINT, diff FROM links WHERE link IS NULL
    UNION ALL
    SELECT links.edit_id, root_id, depth + 1, chain_diff + diff
    FROM chains JOIN links ON link = chains.edit_id
)
SELECT * FROM chains
