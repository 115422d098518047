-- How many senders of each first month send in each later month.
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
active AS (
    SELECT DISTINCT from_address, date_trunc('month', epoch_ms(block_timestamp * 1000)) AS month
    FROM lines WHERE from_address IS NOT NULL AND block_timestamp BETWEEN 0 AND 253402300799
),
cohorts AS (SELECT from_address, min(month) AS cohort FROM active GROUP BY 1),
sizes AS (SELECT cohort, count(*) AS size FROM cohorts GROUP BY 1)
SELECT strftime(cohort, '%Y-%m') AS cohort, strftime(month, '%Y-%m') AS month, date_diff('month', cohort, month)::INTEGER AS months_since,
       count(*)::BIGINT AS active_senders, size::BIGINT AS cohort_size, count(*) / size AS retention
FROM active JOIN cohorts USING (from_address) JOIN sizes USING (cohort) GROUP BY cohort, month, size
