"""DuckDB SQL reference implementations of selected queries, used to verify results in tests."""

EXACT_DUPLICATES_SQL = """
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = keep_id AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW same AS (PARTITION BY coalesce(text, ''))
"""

REPEATED_PASSAGES_SQL = r"""
WITH words AS (
    SELECT doc_id, unnest(list) AS word, generate_subscripts(list, 1) AS place
    FROM (SELECT doc_id, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS list FROM documents)
), windows AS (
    SELECT *, count(*) OVER ahead AS size, string_agg(word, ' ') OVER ahead AS passage
    FROM words
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING)
), judged AS (
    SELECT doc_id, word, place, size = 35 AND count(*) OVER (PARTITION BY passage) > 1 AS repeated
    FROM windows
), covered AS (
    SELECT *, bool_or(repeated) OVER (PARTITION BY doc_id ORDER BY place ROWS 34 PRECEDING) AS gone
    FROM judged
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (gone) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT gone), '')) AS kept_sha256
FROM documents LEFT JOIN covered USING (doc_id)
GROUP BY doc_id
"""

NEAR_DUPLICATES_SQL = r"""
WITH RECURSIVE lowered AS (
    SELECT doc_id,
           regexp_extract_all(
               translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x20\x09-\x0D]+') AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id,
           unnest([words[i:i + 4] FOR i IN range(1, greatest(len(words) - 3, 2))]) AS shingle
    FROM lowered
    WHERE len(words) > 0
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles
    FROM documents LEFT JOIN shingles USING (doc_id)
    GROUP BY doc_id
), links AS (
    SELECT a, b
    FROM (SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS common
          FROM shingles x JOIN shingles y USING (shingle)
          GROUP BY a, b)
    JOIN sizes x ON x.doc_id = a
    JOIN sizes y ON y.doc_id = b
    WHERE 100 * common >= 80 * (x.n_shingles + y.n_shingles - common)
), reachable AS (
    SELECT doc_id, doc_id AS other FROM documents
    UNION
    SELECT doc_id, b FROM reachable JOIN links ON a = other
)
SELECT doc_id, n_shingles, min(other) AS component_id
FROM sizes JOIN reachable USING (doc_id)
GROUP BY doc_id, n_shingles
"""

NEAREST_EMBEDDINGS_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS vector
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scored AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.vector, c.vector)::BIGINT AS score
    FROM vectors q JOIN vectors c ON c.vec_id <> q.vec_id
    WHERE q.vec_id % 50 = 0
)
SELECT query_id,
       (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank,
       vec_id, score
FROM scored
QUALIFY rank <= 5
"""

BENCHMARK_LIKE_DOCUMENTS_SQL = r"""
WITH RECURSIVE features AS (
    SELECT doc_id, is_target,
           unnest(regexp_extract_all(
               translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')) AS word
    FROM (SELECT doc_id, false AS is_target, text FROM documents
          UNION ALL
          SELECT NULL, true, text FROM benchmark)
), shifted(byte, bits, state) AS (
    SELECT range, 0, range FROM range(256)
    UNION ALL
    SELECT byte, bits + 1, xor(state >> 1, (state & 1) * 3988292384) FROM shifted WHERE bits < 8
), summed(word, rest, state) AS (
    SELECT DISTINCT word, hex(encode(word)), 4294967295 FROM features
    UNION ALL
    SELECT word, rest[3:], xor(summed.state >> 8, shifted.state)
    FROM summed
    JOIN shifted ON bits = 8 AND byte = xor(summed.state & 255, ('0x0' || rest[:2])::BIGINT)
    WHERE rest <> ''
), bucketed AS (
    SELECT doc_id, is_target, xor(state, 4294967295) % 10000 AS bucket
    FROM features JOIN summed USING (word)
    WHERE rest = ''
), counted AS (
    SELECT bucket, count(*) FILTER (is_target)::DOUBLE AS t, count(*) FILTER (NOT is_target) AS s
    FROM bucketed
    GROUP BY bucket
), gains AS (
    SELECT bucket, floor(1000 * ln((t + 1) * (sum(s) OVER () + 10000)
                                   / ((s + 1) * (sum(t) OVER () + 10000)))) AS gain
    FROM counted
), scored AS (
    SELECT doc_id, count(gain) AS n_features, coalesce(floor(avg(gain)), 0)::BIGINT AS weight,
           weight + floor(-1000 * ln(-ln(
               (('0x' || sha256('2024:' || doc_id)[:8])::BIGINT + 0.5::DOUBLE) / 4294967296
           )))::BIGINT AS score
    FROM documents LEFT JOIN bucketed USING (doc_id) LEFT JOIN gains USING (bucket)
    GROUP BY doc_id
), drawn AS (
    SELECT doc_id, row_number() OVER (ORDER BY score DESC, doc_id) AS rank
    FROM scored
    WHERE n_features >= 20
    QUALIFY rank <= 10 * count(*) OVER () // 100
)
SELECT * FROM scored LEFT JOIN drawn USING (doc_id)
"""

SOURCE_DIVERGENCE_SQL = r"""
WITH labelled AS (
    SELECT doc_id, coalesce(lang, '') AS lang, coalesce(source, '') AS source, text FROM documents
), uses AS (
    SELECT doc_id, lang, source,
           unnest(regexp_extract_all(
               translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM labelled
), kept AS (
    SELECT lang, term, count(*) OVER language AS v,
           1 + 1000000000::HUGEINT * (count(*) + 2) // (sum(count(*)) OVER language + 2 * v) AS q
    FROM uses
    GROUP BY lang, term
    HAVING count(DISTINCT doc_id) >= 10
    WINDOW language AS (PARTITION BY lang)
), sources AS (
    SELECT DISTINCT lang, source FROM labelled
), counted AS (
    SELECT lang, source, term, v, q, count(doc_id) AS n
    FROM sources JOIN kept USING (lang) LEFT JOIN uses USING (lang, source, term)
    GROUP BY ALL
), shares AS (
    SELECT *,
           1 + 1000000000::HUGEINT * (n + 2)
               // (sum(n) OVER (PARTITION BY lang, source) + 2 * v) AS p
    FROM counted
), distances AS (
    SELECT lang, a.source, b.source AS item, sum((a.p - b.p) * (a.p - b.p) // (a.p + b.p)) AS value
    FROM shares a JOIN shares b USING (lang, term)
    GROUP BY ALL
), findings AS (
    SELECT lang, source, 'pair' AS part, item, coalesce(value, 0) AS value
    FROM sources
    JOIN (SELECT lang, source AS item FROM sources) USING (lang)
    LEFT JOIN distances USING (lang, source, item)
    WHERE item <> source
    UNION ALL
    SELECT lang, source, 'term', term, (p - q) * (p - q) // (p + q)
    FROM shares
    WHERE n > 0 AND p > q
)
SELECT lang, source, part, item, value::BIGINT AS value,
       (row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item))::INT AS rank
FROM findings
QUALIFY part = 'pair' OR rank <= 10
"""
