SELECT msg_seq, reason, payload
FROM screened_messages
WHERE reason IS NOT NULL
