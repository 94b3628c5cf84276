-- Each language's 2,000 best collocations, from plain counts of all phrases of up to three words.
WITH pieces AS (
    SELECT coalesce(lang, 'und') AS lang,
           regexp_extract_all(unnest(regexp_split_to_array(
               translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[.,;:!?\x0A-\x0D]')), '[^\x20\x09]+') AS words
    FROM documents
), counts AS (
    SELECT lang, phrase, string_split(phrase, ' ') AS words, count(*) AS f
    FROM (
        SELECT lang, unnest([array_to_string(words[i:i + more], ' ')
                             FOR i IN generate_series(1, len(words) - more)]) AS phrase
        FROM (SELECT *, unnest([0, 1, 2]) AS more FROM pieces)
    )
    GROUP BY lang, phrase
), candidates AS (
    SELECT * FROM counts WHERE len(words) > 1 AND f >= 10
), nested AS (
    SELECT lang, unnest([words[1:2], words[2:3]]) AS words, f FROM candidates WHERE len(words) = 3
), cuts AS (
    SELECT *, unnest(range(1, len(words))) AS k
    FROM candidates c
    ANTI JOIN nested n ON n.lang = c.lang AND n.words = c.words AND 100 * n.f >= 50 * c.f
), scored AS (
    SELECT c.lang, c.phrase, c.f AS a, head.f AS l, tail.f AS r,
           (1000000::HUGEINT * c.f * c.f // (head.f::HUGEINT * tail.f))::BIGINT AS score
    FROM cuts c
    JOIN counts head ON head.lang = c.lang AND head.phrase = array_to_string(c.words[:k], ' ')
    JOIN counts tail ON tail.lang = c.lang AND tail.phrase = array_to_string(c.words[k + 1:], ' ')
    QUALIFY row_number() OVER (PARTITION BY c.lang, c.phrase ORDER BY score, k) = 1
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
       phrase, a, l, r, n, score
FROM scored
JOIN (SELECT lang, sum(len(words))::BIGINT AS n FROM pieces GROUP BY lang) USING (lang)
QUALIFY rank <= 2000
