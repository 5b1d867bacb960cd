"""Common table expressions (CTEs) shared by the reference SQL of several queries."""

PARSED_INTEGERS = """parsed AS (
    SELECT file_name, line_no, line, regexp_full_match(line, '[+-]?[0-9]+') AS well_formed,
           CASE WHEN well_formed THEN TRY_CAST(line AS BIGINT) END AS val
    FROM number_lines)"""

PARSED_TRIPLES = """tokens AS (
    SELECT line, [CASE WHEN regexp_full_match(token, '[+-]?[0-9]+') THEN TRY_CAST(token AS BIGINT) END
                  FOR token IN string_split(line, ' ')[1:3]] AS t
    FROM triple_lines),
triples AS (SELECT t[1] AS i, t[2] AS j, t[3] AS v FROM tokens WHERE t[1] >= -1 AND t[2] >= 0 AND t[3] IS NOT NULL)"""

BUCKETED_NUMBERS = """value_buckets AS (
    SELECT val, count(cut) AS bucket
    FROM (SELECT DISTINCT val FROM numbers WHERE val IS NOT NULL) LEFT JOIN splitters ON cut <= val GROUP BY val),
bucketed AS (SELECT * FROM numbers LEFT JOIN value_buckets USING (val))"""

MERGED_CELLS = """cells AS (
    SELECT i, j, sum(a) AS a FROM matrix_cells WHERE i IS NOT NULL AND j IS NOT NULL AND a IS NOT NULL GROUP BY i, j)"""

MERGED_ENTRIES = """entries AS (
    SELECT j, sum(v) AS v FROM vector_entries WHERE j IS NOT NULL AND v IS NOT NULL GROUP BY j)"""

EDITED_CELLS = f"""{MERGED_CELLS},
winners AS (
    SELECT i, j, CASE WHEN op = 'set' THEN a END AS a, change_id FROM cell_changes
    WHERE i IS NOT NULL AND j IS NOT NULL AND (op = 'delete' OR op = 'set' AND a IS NOT NULL)
    QUALIFY row_number() OVER (PARTITION BY i, j ORDER BY changed_at DESC, change_id DESC) = 1),
edited AS (SELECT * FROM winners UNION ALL SELECT i, j, a, NULL FROM cells ANTI JOIN winners USING (i, j))"""
