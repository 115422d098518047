-- One row per transaction hash from its first arrival, with the number of copies.
WITH parsed AS (
    SELECT src_file, line_no, NULLIF(p[1], '') AS hash, TRY_CAST(NULLIF(regexp_extract(p[4], '^\s*([+-]?[0-9]+)\s*$', 1), '') AS BIGINT) AS block_number, TRY_CAST(NULLIF(regexp_extract(p[12], '^\s*([+-]?[0-9]+)\s*$', 1), '') AS BIGINT) AS block_timestamp,
           NULLIF(p[6], '') AS from_address, NULLIF(p[7], '') AS to_address, TRY_CAST(NULLIF(regexp_extract(p[8], '^\s*([+-]?[0-9]+)\s*$', 1), '') AS DECIMAL(38,0)) AS value,
           TRY_CAST(NULLIF(regexp_extract(p[9], '^\s*([+-]?[0-9]+)\s*$', 1), '') AS BIGINT) AS gas, TRY_CAST(NULLIF(regexp_extract(p[10], '^\s*([+-]?[0-9]+)\s*$', 1), '') AS DECIMAL(38,0)) AS gas_price, NULLIF(p[11], '') AS input
    FROM (SELECT src_file, line_no, string_split(line, ',') AS p FROM tx_lines)
    WHERE len(p) = 15 AND p[1] <> 'hash'
),
ranked AS (SELECT *, row_number() OVER (PARTITION BY hash ORDER BY src_file, line_no) AS k, count(*) OVER (PARTITION BY hash) AS copies
           FROM parsed WHERE hash IS NOT NULL)
SELECT hash, src_file, line_no, block_number, block_timestamp, from_address, to_address, value, gas, gas_price, input, copies::BIGINT AS copies
FROM ranked WHERE k = 1
