-- Blocks whose parent is not held, with the largest smaller number of any block.
WITH parsed AS (
    SELECT src_file, line_no, TRY_CAST(NULLIF(regexp_extract(p[1], '^\s*([+-]?[0-9]+)\s*$', 1), '') AS BIGINT) AS number,
           NULLIF(p[2], '') AS hash, NULLIF(p[3], '') AS parent_hash
    FROM (SELECT src_file, line_no, string_split(line, ',') AS p FROM block_lines)
    WHERE len(p) = 19 AND p[1] <> 'number'
),
blocks AS (SELECT * FROM parsed WHERE hash IS NOT NULL QUALIFY row_number() OVER (PARTITION BY hash ORDER BY src_file, line_no) = 1)
SELECT hash, number, parent_hash, (SELECT max(o.number) FROM blocks o WHERE o.number < b.number) AS previous_number
FROM blocks b
WHERE parent_hash IS NOT NULL AND NOT regexp_full_match(parent_hash, '0x0+') AND parent_hash NOT IN (SELECT hash FROM blocks)
