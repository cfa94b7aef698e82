SELECT *, regexp_matches(line,
       '^(\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d|\w{3} \w{3} \s?\d{1,2} \d\d:\d\d:\d\d \d{4})') AS is_header
FROM log_line_scan
