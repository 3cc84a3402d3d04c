SELECT msg_seq, received_at, payload,
       doc IS NOT NULL AS well_formed,
       CASE WHEN json_type(doc, '$.MessageType') = 'VARCHAR' THEN doc ->> '$.MessageType' END AS message_type,
       CASE WHEN json_type(doc, '$.MetaData.MMSI') IN ('VARCHAR', 'BIGINT', 'UBIGINT')
            THEN doc ->> '$.MetaData.MMSI' END AS vessel_id,
       CASE WHEN doc IS NOT NULL AND json_type(doc, '$.MetaData.ShipName') IS NULL THEN 'Sconosciuta'
            WHEN json_type(doc, '$.MetaData.ShipName') = 'VARCHAR' THEN doc ->> '$.MetaData.ShipName' END AS vessel_name,
       CASE WHEN json_type(doc, '$.MetaData.latitude') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
            THEN TRY_CAST(doc ->> '$.MetaData.latitude' AS DOUBLE) END AS lat,
       CASE WHEN json_type(doc, '$.MetaData.longitude') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
            THEN TRY_CAST(doc ->> '$.MetaData.longitude' AS DOUBLE) END AS lon,
       CASE WHEN strftime(TRY_CAST(time_text AS TIMESTAMP), '%Y-%m-%d %H:%M:%S') = time_text
            THEN TRY_CAST(time_text AS TIMESTAMP) END AS event_time
FROM (
    SELECT *, split_part(doc ->> '$.MetaData.time_utc', '.', 1) AS time_text
    FROM (
        SELECT *, CASE WHEN json_valid(payload) AND regexp_matches(payload, '^\s*\{') THEN payload END AS doc
        FROM ais_messages
    )
)
