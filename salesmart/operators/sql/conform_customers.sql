SELECT * EXCLUDE (malformed, incomplete), NOT (malformed OR incomplete) AS is_sound
FROM {parsed_customers}
