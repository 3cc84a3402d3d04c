SELECT msg_seq, well_formed, message_type, vessel_id, vessel_name, lat, lon, event_time
FROM decoded_messages
