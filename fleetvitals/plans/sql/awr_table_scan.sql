WITH sections(phrase, section_no, section) AS (
    VALUES ('database instance information', 1, 'instance'), ('host information', 2, 'host'),
           ('snapshot information', 3, 'snapshot'), ('instance efficiency percentages', 6, 'efficiency')
), grid AS (
    SELECT path, section_no, table_pos, row_pos, section, cells
    FROM awr_table_rows JOIN sections USING (phrase) WHERE row_pos IS NOT NULL
    UNION ALL
    SELECT DISTINCT path, section_no, table_pos, NULL, 'spacer', ['']
    FROM awr_table_rows JOIN sections USING (phrase) WHERE section_no <= 2
    UNION ALL
    SELECT path, section_no, 0, 0, section, [cell]
    FROM file_texts, (VALUES (4, 'spacer', ''), (5, 'title', 'Instance Efficiency Percentages (Target 100%)'))
         AS fixed(section_no, section, cell)
    WHERE kind = 'awr' AND text IS NOT NULL
)
SELECT path, (row_number() OVER (PARTITION BY path ORDER BY section_no, table_pos, row_pos NULLS LAST))::INT AS row_no,
       section, list_resize(cells, max(len(cells)) OVER (PARTITION BY path), '') AS cells
FROM grid
