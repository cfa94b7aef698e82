SELECT * FROM alert_time_filter
