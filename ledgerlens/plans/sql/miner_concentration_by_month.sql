-- Blocks, miners, top share and Herfindahl index per UTC month.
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
, per AS (SELECT strftime(epoch_ms(ts * 1000), '%Y-%m') AS month, miner, count(*)::BIGINT AS blocks FROM blocks WHERE ts IS NOT NULL GROUP BY 1, 2)
SELECT month, sum(blocks)::BIGINT AS blocks, count(*)::BIGINT AS miners, max(blocks)::DOUBLE / sum(blocks) AS top_miner_share,
       sum(blocks::DOUBLE * blocks) / (sum(blocks)::DOUBLE * sum(blocks)) AS hhi
FROM per GROUP BY month
