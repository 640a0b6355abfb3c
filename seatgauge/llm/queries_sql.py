"""DuckDB equivalents of the corpus queries that can be expressed in SQL."""

EXACT_DUPLICATES = r"""
WITH digested AS (
    SELECT doc_id, length(coalesce(text, '')) AS characters,
           sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g')) AS text_sha256
    FROM documents
)
SELECT doc_id, first_value(doc_id) OVER preference AS keep_id, count(*) OVER (PARTITION BY text_sha256) AS group_size,
       row_number() OVER preference = 1 AS kept, text_sha256
FROM digested
WINDOW preference AS (PARTITION BY text_sha256 ORDER BY characters DESC, doc_id NULLS LAST)
"""

TOP_COLLOCATIONS = r"""
WITH lowered AS (
    SELECT coalesce(lang, 'und') AS lang,
           translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents
), pieces AS (
    SELECT lang, regexp_extract_all(unnest(regexp_split_to_array(text, '[.,;:!?\x0A-\x0D]')), '[^\x20\x09]+') AS words
    FROM lowered
), places AS (
    SELECT lang, unnest(words) AS w1, unnest(words[2:]) AS w2, unnest(words[3:]) AS w3 FROM pieces
), singles AS (
    SELECT lang, w1 AS phrase, count(*) AS f FROM places GROUP BY ALL
), pairs AS (
    SELECT lang, w1, w2, w1 || ' ' || w2 AS phrase, count(*) AS f
    FROM places WHERE w2 IS NOT NULL GROUP BY ALL HAVING f >= 10
), triples AS (
    SELECT lang, w1, w3, w1 || ' ' || w2 AS front, w2 || ' ' || w3 AS back, count(*) AS f
    FROM places WHERE w3 IS NOT NULL GROUP BY ALL HAVING f >= 10
), around AS (
    SELECT lang, unnest([front, back]) AS phrase, f AS longer FROM triples
), cuts AS (
    SELECT lang, f AS a, 1 AS k, w1 AS head, w2 AS rest
    FROM pairs ANTI JOIN around ON around.lang = pairs.lang AND around.phrase = pairs.phrase AND 100 * longer >= 50 * f
    UNION ALL SELECT lang, f, 1, w1, back FROM triples
    UNION ALL SELECT lang, f, 2, front, w3 FROM triples
), parts AS (
    FROM singles UNION ALL SELECT lang, phrase, f FROM pairs
), weakest AS (
    SELECT cuts.lang, head || ' ' || rest AS whole, a, heads.f AS l, rests.f AS r,
           (1000000::HUGEINT * a * a // (l::HUGEINT * r))::BIGINT AS score
    FROM cuts
    JOIN parts heads ON heads.lang = cuts.lang AND heads.phrase = head
    JOIN parts rests ON rests.lang = cuts.lang AND rests.phrase = rest
    QUALIFY row_number() OVER (PARTITION BY cuts.lang, whole ORDER BY score, k) = 1
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, whole) AS rank,
       whole AS phrase, a, l, r, n, score
FROM weakest JOIN (SELECT lang, sum(f)::BIGINT AS n FROM singles GROUP BY lang) USING (lang)
QUALIFY rank <= 2000
"""
