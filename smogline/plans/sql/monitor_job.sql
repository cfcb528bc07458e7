SELECT alert_offset, value FROM alert_messages WHERE value IS NOT NULL
