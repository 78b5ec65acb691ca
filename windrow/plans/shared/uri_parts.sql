-- The decoded `paths` and `parameters` of each different `uri` in a relation named `uris`.
uri_halves AS (
    SELECT DISTINCT uri, replace(regexp_extract(uri, '^[^?#]*'), '+', '%2B') AS raw_path,
        regexp_extract(uri, '^[^?#]*[?]([^#]*)', 1) AS query
    FROM uris
), uri_pieces AS (
    SELECT uri, ltrim(unnest(pieces), '=') AS piece, generate_subscripts(pieces, 1) AS piece_pos
    FROM (SELECT uri, regexp_split_to_array(query, '[&;]') AS pieces FROM uri_halves)
), uri_pairs AS (
    SELECT uri, piece_pos, split_part(piece, '=', 1) AS raw_name,
        substr(piece, length(raw_name) + 2) AS raw_value
    FROM uri_pieces WHERE piece <> ''
), encoded AS (
    SELECT raw_path AS raw FROM uri_halves
    UNION SELECT raw_name FROM uri_pairs
    UNION SELECT raw_value FROM uri_pairs
), decoded AS (
    -- A token is plain text, or the escapes of one whole or broken-off UTF-8 sequence.
    SELECT raw, coalesce(array_to_string(list_transform(
        regexp_extract_all(replace(raw, '+', ' '), '(?i)[^%]+'
            || '|%(c[2-9a-f]|d.)%[89ab].'
            || '|%(e0%[ab].|e[1-9a-f]%[89ab].)(%[89ab].)?'
            || '|%(f0%[9ab].|f[1-3]%[89ab].|f4%8.)(%[89ab].){0,2}'
            || '|%..'),
        lambda token: CASE
            WHEN regexp_full_match(token, '(?i)[^%]+|%[0-7].|%[cd].%..|%e.%..%..|%f.%..%..%..')
            THEN url_decode(token) ELSE chr(65533) END
    ), ''), '') AS text
    FROM encoded WHERE regexp_full_match(raw, '([^%]|%[0-9A-Fa-f]{2})*')
), paths AS (
    SELECT uri, text AS path FROM uri_halves JOIN decoded ON raw = raw_path
), parameters AS (
    SELECT uri, n.text AS name, v.text AS value,
        row_number() OVER (PARTITION BY uri ORDER BY piece_pos)::INTEGER AS param_pos,
        row_number() OVER (PARTITION BY uri, n.text ORDER BY piece_pos) = 1 AS is_first,
        CASE WHEN regexp_full_match(v.text, '[+-]?[0-9]+')
            THEN TRY_CAST(v.text AS INTEGER) END AS number
    FROM uri_pairs JOIN decoded n ON n.raw = raw_name LEFT JOIN decoded v ON v.raw = raw_value
)
