SELECT *, regexp_matches(message, 'ORA-0|completed successfully|LICENSE_SESSIONS_WARNING') AS is_hidden,
       regexp_matches(upper(message), 'ORA-|WARNING|FATAL NI') AND NOT is_hidden AS is_notable
FROM alert_blocks WHERE ts IS NOT NULL
