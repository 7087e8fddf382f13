WITH numbered AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id, source, text,
        string_split(text, chr(10)) AS parts
    FROM documents
),
lines AS (
    SELECT *, regexp_extract_all(line, '[^\x20\x09-\x0D]+') AS words
    FROM (
        SELECT row_no, source, unnest(parts) AS line, generate_subscripts(parts, 1) AS line_no
        FROM numbered
    )
),
spread AS (
    SELECT words, len(words) > 0 AND count(DISTINCT coalesce(source, '')) >= 5 AS boilerplate
    FROM lines GROUP BY words
),
cleaned AS (
    SELECT row_no,
        coalesce(string_agg(line, chr(10) ORDER BY line_no) FILTER (NOT boilerplate), '') AS text,
        count(*) FILTER (boilerplate) AS removed_lines,
        sum(len(words)) FILTER (boilerplate) AS removed_words
    FROM lines JOIN spread USING (words) GROUP BY row_no
)
SELECT doc_id, source, cleaned.text, coalesce(removed_lines, 0) AS removed_lines,
    coalesce(removed_words, 0)::BIGINT AS removed_words
FROM numbered LEFT JOIN cleaned USING (row_no)
