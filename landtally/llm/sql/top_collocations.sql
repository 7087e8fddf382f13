WITH pieces AS (
    SELECT coalesce(lang, 'und') AS lang, unnest(regexp_split_to_array(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[.,;:!?\x0A-\x0D]')) AS piece
    FROM documents
),
word_lists AS (SELECT lang, regexp_extract_all(piece, '[^\x20\x09]+') AS words FROM pieces),
occurrences AS (
    SELECT lang, size,
        unnest(list_transform(range(1, len(words) - size + 2), lambda i: words[i:i + size - 1]))
            AS words
    FROM word_lists, (VALUES (1), (2), (3)) AS sizes(size)
),
totals AS (SELECT lang, count(*) AS n FROM occurrences WHERE size = 1 GROUP BY lang),
frequent AS (SELECT lang, size, words, count(*) AS f FROM occurrences GROUP BY ALL HAVING f >= 10),
cuts AS (SELECT *, unnest(range(1, size)) AS k FROM frequent),
weakest AS (
    SELECT cuts.lang, cuts.words, cuts.f AS a, head.f AS l, tail.f AS r,
        (1000000 * cuts.f::HUGEINT * cuts.f // (head.f::HUGEINT * tail.f))::BIGINT AS score
    FROM cuts
    JOIN frequent AS head ON head.lang = cuts.lang AND head.words = cuts.words[:k]
    JOIN frequent AS tail ON tail.lang = cuts.lang AND tail.words = cuts.words[k + 1:]
    QUALIFY row_number() OVER (PARTITION BY cuts.lang, cuts.words ORDER BY score, k) = 1
),
covers AS (SELECT lang, unnest([words[:2], words[2:]]) AS words, f FROM frequent WHERE size = 3),
uncovered AS (
    SELECT weakest.*, array_to_string(weakest.words, ' ') AS phrase
    FROM weakest
    ANTI JOIN covers
        ON covers.lang = weakest.lang AND covers.words = weakest.words AND 100 * f >= 50 * a
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
    phrase, a, l, r, n, score
FROM uncovered JOIN totals USING (lang)
QUALIFY rank <= 2000
