-- Scam reports linked through shared addresses, with the Wei each group took in.
WITH RECURSIVE reports AS (
    SELECT DISTINCT r.id AS id FROM (SELECT from_json(doc, '{"id":"BIGINT"}') AS r FROM scam_json) WHERE r.id IS NOT NULL
),
lines AS (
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
pairs AS (
    SELECT DISTINCT r.id AS id, NULLIF(lower(regexp_replace(a, '^\s+|\s+$', '', 'g')), '') AS address
    FROM (SELECT from_json(doc, '{"id":"BIGINT","addresses":["VARCHAR"]}') AS r FROM scam_json) AS j(r),
         unnest(coalesce(r.addresses, []::VARCHAR[])) AS u(a)
    WHERE r.id IS NOT NULL AND NULLIF(lower(regexp_replace(a, '^\s+|\s+$', '', 'g')), '') IS NOT NULL
),
links AS (SELECT DISTINCT a.id, b.id AS other FROM pairs a JOIN pairs b USING (address)),
reach AS (
    SELECT id, id AS other FROM reports
    UNION
    SELECT reach.id, links.other FROM reach JOIN links ON links.id = reach.other
),
members AS (SELECT id, min(other) AS campaign_id FROM reach GROUP BY 1),
received AS (
    SELECT lower(regexp_replace(to_address, '^\s+|\s+$', '', 'g')) AS address, count(*) AS n, sum(value) AS wei FROM lines WHERE value IS NOT NULL GROUP BY 1
),
income AS (
    SELECT campaign_id, count(*) AS addresses, sum(n) AS n, sum(wei) AS wei
    FROM (SELECT DISTINCT campaign_id, address FROM pairs JOIN members USING (id)) LEFT JOIN received USING (address) GROUP BY 1
)
SELECT campaign_id, list(id ORDER BY id) AS report_ids, coalesce(any_value(addresses), 0)::BIGINT AS address_count,
       coalesce(any_value(n), 0)::BIGINT AS transactions, coalesce(any_value(wei), 0)::DECIMAL(38,0) AS received_wei
FROM members LEFT JOIN income USING (campaign_id) GROUP BY 1
