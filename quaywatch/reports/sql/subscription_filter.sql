SELECT msg_seq, min(box_id) AS box_id, count(*)::INT AS box_count, lat, lon
FROM decoded_messages
JOIN coverage_boxes
  ON lat BETWEEN lat_min::DOUBLE AND lat_max::DOUBLE AND lon BETWEEN lon_min::DOUBLE AND lon_max::DOUBLE
WHERE message_type = 'PositionReport'
GROUP BY msg_seq, lat, lon
