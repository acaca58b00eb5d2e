-- Each document without the lines on over 1% and at least 5 of its source's distinct texts.
WITH distinct_pages AS (
    SELECT source, text, count(*) OVER (PARTITION BY source) AS source_pages
    FROM (SELECT DISTINCT source, text FROM documents WHERE text IS NOT NULL)
), page_lines AS (
    SELECT DISTINCT *, trim(unnest(string_split(text, chr(10))), ' ' || chr(9) || chr(13)) AS line
    FROM distinct_pages
), boilerplate AS (
    SELECT source, list(line) AS dropped
    FROM (
        SELECT source, line
        FROM page_lines
        WHERE line <> ''
        GROUP BY source, line, source_pages
        HAVING count(*) >= 5 AND 100 * count(*) > source_pages
    )
    GROUP BY source
), stripped AS (
    SELECT
        d.doc_id,
        d.source,
        string_split(d.text, chr(10)) AS lines,
        list_filter(lines, lambda line: NOT coalesce(
            list_contains(dropped, trim(line, ' ' || chr(9) || chr(13))), false
        )) AS kept
    FROM documents d
    LEFT JOIN boilerplate b ON b.source IS NOT DISTINCT FROM d.source
)
SELECT
    doc_id,
    source,
    if(kept = [], '', array_to_string(kept, chr(10))) AS text,
    coalesce(len(lines), 0)::INTEGER AS n_lines,
    coalesce(len(lines) - len(kept), 0)::INTEGER AS n_lines_dropped
FROM stripped
