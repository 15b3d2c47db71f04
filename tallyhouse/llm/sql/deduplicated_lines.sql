WITH lines AS (
    SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS place
    FROM (SELECT doc_id, string_split(text, chr(10)) AS parts FROM documents)
), windows AS (
    SELECT doc_id, place AS first_place, lead(place, 2) OVER in_order AS last_place,
           [bare, lead(bare) OVER in_order, lead(bare, 2) OVER in_order] AS content
    FROM (SELECT *, trim(line, ' ' || chr(9) || chr(13)) AS bare FROM lines)
    WHERE bare != ''
    WINDOW in_order AS (PARTITION BY doc_id ORDER BY place)
), later AS (
    SELECT * FROM windows
    WHERE last_place IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY content ORDER BY doc_id, first_place) > 1
), marked AS (
    SELECT *, EXISTS (
        SELECT 1 FROM later
        WHERE later.doc_id = lines.doc_id AND place BETWEEN first_place AND last_place
    ) AS removed
    FROM lines
)
SELECT doc_id,
       CASE WHEN count(line) > 0
            THEN coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (WHERE NOT removed), '')
       END AS text,
       count(*) FILTER (WHERE removed) AS n_lines_removed
FROM documents LEFT JOIN marked USING (doc_id)
GROUP BY doc_id
