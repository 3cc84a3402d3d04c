WITH newest AS (
    SELECT vessel_id, vessel_name FROM cleaned_staging
    QUALIFY row_number() OVER (PARTITION BY vessel_id ORDER BY event_time DESC NULLS FIRST, ingest_seq DESC) = 1
)
SELECT coalesce(v.vessel_id, n.vessel_id) AS vessel_id,
       CASE WHEN n.vessel_id IS NULL THEN v.vessel_name ELSE n.vessel_name END AS vessel_name,
       CASE WHEN v.vessel_id IS NULL THEN TIMESTAMP '2026-03-27' ELSE v.registered_at END AS registered_at,
       CASE WHEN v.vessel_id IS NULL THEN 'inserted'
            WHEN n.vessel_id IS NOT NULL AND n.vessel_name IS DISTINCT FROM v.vessel_name THEN 'updated'
            ELSE 'unchanged' END AS outcome
FROM vessels v
FULL JOIN newest n ON n.vessel_id = v.vessel_id
