-- Block lines the miner and time-based reports cannot use, with the first reason.
WITH pieces AS (SELECT src_file, line_no, line, string_split(line, ',') AS p FROM block_lines)
SELECT src_file, line_no,
       CASE WHEN p[1] = 'number' THEN 'header'
            WHEN len(p) <> 19 THEN 'width'
            WHEN TRY_CAST(NULLIF(regexp_extract(p[13], '^\s*([+-]?[0-9]+)\s*$', 1), '') AS BIGINT) IS NULL THEN 'bad_size'
            WHEN coalesce(TRY_CAST(NULLIF(regexp_extract(p[17], '^\s*([+-]?[0-9]+)\s*$', 1), '') AS BIGINT) BETWEEN 0 AND 253402300799, false) = false THEN 'bad_timestamp' END AS reason,
       line
FROM pieces WHERE reason IS NOT NULL
