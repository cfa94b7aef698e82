SELECT site, snapshot, instance_name, line_no,
       row_number() OVER (PARTITION BY site, snapshot, instance_name ORDER BY line_no) AS line_index, line
FROM (SELECT DISTINCT site, snapshot, instance_name, line_no,
             regexp_replace(replace(line, chr(65533), ''), '^[<space>]+|[<space>]+$', '', 'g') AS line
      FROM alert_lines)
WHERE line <> ''
