-- Ids in deal mappings that name a deal or merchant but for spaces and leading zeros.
WITH written AS (
    SELECT 'deal' AS id_kind, id AS written_id FROM deal_mapping WHERE type = 'deal'
    UNION ALL
    SELECT 'merchant', unnest(mappings.merchant).id FROM deal_mapping WHERE type = 'deal'
), known AS (
    SELECT 'deal' AS id_kind, _id AS intended_id FROM deal
    UNION SELECT 'merchant', merchantid FROM merchant
)
SELECT written.id_kind, written_id, intended_id, count(*) AS reference_count
FROM written
JOIN known ON known.id_kind = written.id_kind AND intended_id = try_cast(written_id AS BIGINT)
WHERE regexp_full_match(written_id, ' *[0-9]+ *') AND written_id <> intended_id::VARCHAR
GROUP BY ALL
