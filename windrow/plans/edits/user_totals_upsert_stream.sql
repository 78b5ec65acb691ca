WITH {{topic_lines}}, entries AS (
    SELECT user_name, sum_diff AS opening, 0 AS edit, 0 AS diff FROM topic_lines WHERE sum_diff IS NOT NULL
    UNION ALL
    SELECT coalesce(user_name, 'null'), 0, 1, coalesce(byte_diff, 0) FROM page_edits
)
SELECT user_name, sum(opening)::BIGINT AS opening_sum, sum(edit)::BIGINT AS edits,
    sum(diff)::BIGINT AS edit_sum, opening_sum + edit_sum AS total
FROM entries
GROUP BY user_name
