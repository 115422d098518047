-- Mean seconds since the next lower-numbered block held, per UTC month.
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
, firsts AS (SELECT number, arg_min(ts, (src_file, line_no)) AS ts FROM blocks WHERE number IS NOT NULL AND ts IS NOT NULL GROUP BY 1),
gaps AS (SELECT ts, ts - lag(ts) OVER (ORDER BY number) AS interval FROM firsts)
SELECT strftime(epoch_ms(ts * 1000), '%Y-%m') AS month, count(*)::BIGINT AS block_count, avg(interval)::DOUBLE AS avg_interval_seconds
FROM gaps WHERE interval IS NOT NULL GROUP BY 1
