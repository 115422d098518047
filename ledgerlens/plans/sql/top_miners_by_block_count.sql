-- The ten miners with the most non-header 19-piece lines.
WITH blocks AS (
    SELECT src_file, line_no, p, p[10] AS miner,
           TRY_CAST(NULLIF(regexp_extract(p[1], '^\s*([+-]?[0-9]+)\s*$', 1), '') AS BIGINT) AS number,
           TRY_CAST(NULLIF(regexp_extract(p[13], '^\s*([+-]?[0-9]+)\s*$', 1), '') AS BIGINT) AS size,
           TRY_CAST(NULLIF(regexp_extract(p[15], '^\s*([+-]?[0-9]+)\s*$', 1), '') AS BIGINT) AS gas_limit,
           TRY_CAST(NULLIF(regexp_extract(p[16], '^\s*([+-]?[0-9]+)\s*$', 1), '') AS BIGINT) AS gas_used,
           CASE WHEN TRY_CAST(NULLIF(regexp_extract(p[17], '^\s*([+-]?[0-9]+)\s*$', 1), '') AS BIGINT) BETWEEN 0 AND 253402300799 THEN TRY_CAST(NULLIF(regexp_extract(p[17], '^\s*([+-]?[0-9]+)\s*$', 1), '') AS BIGINT) END AS ts,
           TRY_CAST(NULLIF(regexp_extract(p[18], '^\s*([+-]?[0-9]+)\s*$', 1), '') AS BIGINT) AS transaction_count
    FROM (SELECT src_file, line_no, string_split(line, ',') AS p FROM block_lines)
    WHERE len(p) = 19
)
SELECT miner, count(*)::BIGINT AS block_count FROM blocks WHERE p[1] <> 'number'
GROUP BY 1 ORDER BY block_count DESC, miner LIMIT 10
