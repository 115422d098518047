-- Each time an address sends after a year or more without sending, or after first receiving if it had never sent.
WITH tx AS (
    SELECT p[1] AS hash, p[6] AS sender, p[7] AS recipient, TRY_CAST(NULLIF(regexp_extract(p[12], '^\s*([+-]?[0-9]+)\s*$', 1), '') AS BIGINT) AS moment
    FROM (SELECT string_split(line, ',') AS p FROM tx_lines) WHERE len(p) = 15
),
sent AS (
    SELECT sender AS address, moment AS woke_at, min(hash) AS hash, lag(moment) OVER (PARTITION BY sender ORDER BY moment) AS sent_before
    FROM tx WHERE moment BETWEEN 0 AND 253402300799 AND sender <> '' GROUP BY sender, moment
),
received AS (SELECT recipient AS address, min(moment) AS first_received FROM tx WHERE moment BETWEEN 0 AND 253402300799 AND recipient <> '' GROUP BY recipient)
SELECT address, woke_at, coalesce(sent_before, first_received) AS silent_since, hash
FROM sent LEFT JOIN received USING (address)
WHERE woke_at - coalesce(sent_before, first_received) >= 31536000
