-- The ten miners with the most bytes mined with their 1..10 rank.
WITH pieces AS (
    SELECT string_split(line, ',') AS p FROM block_lines
),
blocks AS (
    SELECT p[10] AS miner,
           TRY_CAST(NULLIF(regexp_extract(p[13], '^\s*([+-]?[0-9]+)\s*$', 1), '') AS BIGINT) AS size
    FROM pieces WHERE len(p) = 19
),
totals AS (
    SELECT miner, sum(size)::BIGINT AS total_size FROM blocks WHERE size IS NOT NULL GROUP BY 1
)
SELECT (row_number() OVER (ORDER BY total_size DESC, miner))::INTEGER AS rank, miner, total_size
FROM totals ORDER BY total_size DESC, miner LIMIT 10
