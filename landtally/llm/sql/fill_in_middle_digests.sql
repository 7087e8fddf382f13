WITH tokenised AS (
    SELECT doc_id, coalesce(text, '') AS original,
        regexp_extract_all(original, '[A-Za-z]+|[^A-Za-z]') AS tokens, len(tokens) AS n,
        list_transform(
            [1, 9, 17, 25], lambda i: ('0x' || substr(sha256(concat('1:', doc_id)), i, 8))::BIGINT
        ) AS h
    FROM documents
),
cut AS (
    SELECT doc_id, original, n,
        least(h[1] % (n + 1), h[2] % (n + 1)) AS low,
        greatest(h[1] % (n + 1), h[2] % (n + 1)) AS high,
        coalesce(array_to_string(tokens[:low], ''), '') AS prefix,
        coalesce(array_to_string(tokens[low + 1:high], ''), '') AS middle,
        coalesce(array_to_string(tokens[high + 1:], ''), '') AS suffix,
        CASE WHEN n = 0 OR regexp_matches(original, '<[PSM]>') OR h[3] % 100 >= 90 THEN 'plain'
            WHEN h[4] % 100 < 20 THEN 'spm'
            ELSE 'psm' END AS form
    FROM tokenised
)
SELECT doc_id, n, form,
    CASE WHEN form <> 'plain' THEN length(prefix) END AS prefix_chars,
    CASE WHEN form <> 'plain' THEN length(middle) END AS middle_chars,
    sha256(CASE form
        WHEN 'psm' THEN concat('<P>', prefix, '<S>', suffix, '<M>', middle)
        WHEN 'spm' THEN concat('<S>', suffix, '<P>', prefix, '<M>', middle)
        ELSE original END) AS output_sha256,
    sha256(original) AS restored_sha256
FROM cut
