-- Every recipient of at least one percent of the non-header 15-piece lines, with its line count.
WITH tx AS (
    SELECT NULLIF(p[7], '') AS to_address
    FROM (SELECT string_split(line, ',') AS p FROM tx_lines)
    WHERE len(p) = 15 AND p[1] <> 'hash'
),
counted AS (SELECT to_address, count(*)::BIGINT AS estimated_count FROM tx WHERE to_address IS NOT NULL GROUP BY 1)
SELECT to_address, estimated_count FROM counted
WHERE estimated_count >= 0.01 * (SELECT count(*) FROM tx WHERE to_address IS NOT NULL)
