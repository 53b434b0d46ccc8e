-- Each match is one field and what ends it; a line is the run of fields up to a line ending.
WITH matches AS (
    SELECT file_id, table_name,
           regexp_extract_all(content, '(?:"(?:[^"]|"")*(?:"|$))?[^,\n]*?(?:,|\r?\n|$)') AS found
    FROM csv_files
), pieces AS (
    SELECT file_id, table_name, generate_subscripts(found, 1) AS place,
           regexp_extract(unnest(found), '^("((?:[^"]|"")*)(?:"|$))?([^,\n]*?)(,|\r?\n|)$',
                          ['quoted', 'inside', 'rest', 'ending']) AS piece
    FROM matches
), placed AS (
    SELECT *, count(*) FILTER (piece.ending <> ',') OVER (
        PARTITION BY file_id ORDER BY place ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS line
    FROM pieces
), lines AS (
    SELECT file_id, table_name, line,
           list(concat(replace(piece.inside, '""', '"'), piece.rest) ORDER BY place)
               || if(last(piece.ending ORDER BY place) = ',', [''], []) AS fields
    FROM placed GROUP BY file_id, table_name, line
    HAVING bool_or(concat(piece.quoted, piece.rest) <> '' OR piece.ending = ',')
)
SELECT file_id, table_name, row_number() OVER w - 1 AS record_no, first(fields) OVER w AS header,
       fields
FROM lines WINDOW w AS (PARTITION BY file_id ORDER BY line) QUALIFY record_no > 0
