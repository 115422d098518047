-- Every miner with total bytes, blocks and a gap-free rank by bytes, ties by miner.
WITH pieces AS (
    SELECT string_split(line, ',') AS p FROM block_lines
),
blocks AS (
    SELECT p[10] AS miner,
           TRY_CAST(NULLIF(regexp_extract(p[13], '^\s*([+-]?[0-9]+)\s*$', 1), '') AS BIGINT) AS size
    FROM pieces WHERE len(p) = 19
),
totals AS (
    SELECT miner, sum(size)::BIGINT AS total_size, count(*)::BIGINT AS block_count
    FROM blocks WHERE size IS NOT NULL GROUP BY 1
)
SELECT miner, total_size, block_count,
       (row_number() OVER (ORDER BY total_size DESC, miner))::INTEGER AS rank
FROM totals
