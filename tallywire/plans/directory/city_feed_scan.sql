WITH files AS (
    SELECT file_name,
           regexp_extract_all(ltrim(content, chr(65279)), '(?:"[^"]*"|[^\r\n])+') AS lines
    FROM city_feed_files
), lines AS (
    SELECT file_name, generate_subscripts(lines, 1) - 1 AS row_no, unnest(lines) AS line
    FROM files
), fields AS (
    SELECT
        file_name, row_no,
        list_transform(
            regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,]*)', 1),
            lambda text: nullif(if(text LIKE '"%"', replace(text[2:-2], '""', '"'), text), '')
        ) AS f
    FROM lines
)
SELECT
    file_name, body.row_no,
    body.f[list_position(head.f, 'city')] AS city,
    body.f[list_position(head.f, 'countyCode')] AS countycode
FROM fields body
JOIN fields head USING (file_name)
WHERE head.row_no = 0 AND body.row_no > 0
