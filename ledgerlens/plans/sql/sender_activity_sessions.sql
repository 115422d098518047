-- Each sender's transactions, cut where an hour or more passes without one.
WITH lines AS (
    SELECT src_file, line_no, NULLIF(p[1], '') AS hash, TRY_CAST(NULLIF(regexp_extract(p[4], '^\s*([+-]?[0-9]+)\s*$', 1), '') AS BIGINT) AS block_number,
           TRY_CAST(NULLIF(regexp_extract(p[5], '^\s*([+-]?[0-9]+)\s*$', 1), '') AS BIGINT) AS transaction_index,
           NULLIF(p[6], '') AS from_address, NULLIF(p[7], '') AS to_address,
           TRY_CAST(NULLIF(regexp_extract(p[8], '^\s*([+-]?[0-9]+)\s*$', 1), '') AS DECIMAL(38,0)) AS value,
           TRY_CAST(NULLIF(regexp_extract(p[9], '^\s*([+-]?[0-9]+)\s*$', 1), '') AS BIGINT) AS gas,
           TRY_CAST(NULLIF(regexp_extract(p[10], '^\s*([+-]?[0-9]+)\s*$', 1), '') AS DECIMAL(38,0)) AS gas_price,
           TRY_CAST(NULLIF(regexp_extract(p[12], '^\s*([+-]?[0-9]+)\s*$', 1), '') AS BIGINT) AS block_timestamp
    FROM (SELECT src_file, line_no, string_split(line, ',') AS p FROM tx_lines)
    WHERE len(p) = 15
),
transactions AS (
    SELECT * FROM lines WHERE hash IS NOT NULL AND hash <> 'hash'
    QUALIFY row_number() OVER (PARTITION BY hash ORDER BY src_file, line_no) = 1
),
marked AS (
    SELECT *, CASE WHEN block_timestamp - lag(block_timestamp) OVER (PARTITION BY from_address ORDER BY block_timestamp, hash) < 3600 THEN 0 ELSE 1 END AS begins
    FROM transactions WHERE from_address IS NOT NULL AND block_timestamp BETWEEN 0 AND 253402300799
),
numbered AS (SELECT *, sum(begins) OVER (PARTITION BY from_address ORDER BY block_timestamp, hash ROWS UNBOUNDED PRECEDING) AS session FROM marked)
SELECT from_address AS address, min(block_timestamp) AS session_start, max(block_timestamp) AS session_end, count(*) AS transactions,
       coalesce(sum(value), 0)::DECIMAL(38,0) AS total_wei
FROM numbered GROUP BY from_address, session
