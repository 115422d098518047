-- Transaction lines some report cannot use, with the first reason.
WITH pieces AS (SELECT src_file, line_no, line, string_split(line, ',') AS p FROM tx_lines)
SELECT src_file, line_no,
       CASE WHEN p[1] = 'hash' THEN 'header'
            WHEN len(p) <> 15 THEN 'width'
            WHEN coalesce(TRY_CAST(NULLIF(regexp_extract(p[12], '^\s*([+-]?[0-9]+)\s*$', 1), '') AS BIGINT) BETWEEN 0 AND 253402300799, false) = false THEN 'bad_timestamp'
            WHEN TRY_CAST(NULLIF(regexp_extract(p[8], '^\s*([+-]?[0-9]+)\s*$', 1), '') AS DECIMAL(38,0)) IS NULL THEN 'bad_value'
            WHEN TRY_CAST(NULLIF(regexp_extract(p[9], '^\s*([+-]?[0-9]+)\s*$', 1), '') AS BIGINT) IS NULL THEN 'bad_gas'
            WHEN TRY_CAST(NULLIF(regexp_extract(p[10], '^\s*([+-]?[0-9]+)\s*$', 1), '') AS DECIMAL(38,0)) IS NULL THEN 'bad_gas_price' END AS reason,
       line
FROM pieces WHERE reason IS NOT NULL
