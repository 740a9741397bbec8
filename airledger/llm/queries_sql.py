"""DuckDB reference SQL, used by the tests to verify the parts of the corpus queries expressible in SQL."""

RULE_STATISTICS = r"""
WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS text, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words,
           list_filter(string_split(coalesce(text, ''), chr(10)),
                       lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM documents
), words AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
), windows AS (
    SELECT doc_id, place, word || ' ' || lead(word) OVER in_text || ' ' || lead(word, 2) OVER in_text AS three_words
    FROM words WINDOW in_text AS (PARTITION BY doc_id ORDER BY place)
), repeated AS (
    SELECT doc_id, place FROM windows WHERE three_words IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY doc_id, three_words) > 1
), covered AS (
    SELECT doc_id, count(DISTINCT place) AS repeat_words
    FROM (SELECT doc_id, unnest([place, place + 1, place + 2]) AS place FROM repeated) GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words,
       length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(repeat_words, 0) AS n_repeat_words,
       n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM texts LEFT JOIN covered USING (doc_id)
"""

SOURCE_TARGETS = r"""
WITH sized AS (
    SELECT doc_id, source, len(regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')) AS size FROM documents
), sources AS (
    SELECT source, sum(size)::BIGINT AS source_size,
           [5, 2, 1][(row_number() OVER (ORDER BY source NULLS LAST) - 1) % 3 + 1] AS weight
    FROM sized GROUP BY source
), shares AS (
    SELECT (1.5 * sum(source_size) OVER () - 2 * coalesce(sum(source_size) OVER fills_sooner, 0))::DOUBLE
           / (sum(weight) OVER () - coalesce(sum(weight) OVER fills_sooner, 0)) AS share
    FROM sources
    WINDOW fills_sooner AS (ORDER BY source_size / weight, source ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT doc_id, size, source_size, least(2 * source_size, weight * (SELECT max(share) FROM shares))::DOUBLE AS target
FROM sized JOIN sources ON sized.source IS NOT DISTINCT FROM sources.source
"""

EMBEDDING_COMPONENTS = """
WITH RECURSIVE usable AS (
    SELECT vec_id, label, embedding::DOUBLE[] AS vector FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
      AND len(list_filter(embedding, lambda x: x <> 0)) > 0
), links AS MATERIALIZED (
    SELECT one.vec_id, other.vec_id AS other_id
    FROM usable one JOIN usable other ON one.label = other.label AND one.vec_id <> other.vec_id
    WHERE if(len(one.vector) = len(other.vector), list_cosine_similarity(one.vector, other.vector) >= 0.93, false)
), reached AS (
    SELECT vec_id, vec_id AS other_id FROM embeddings
    UNION
    SELECT reached.vec_id, links.other_id FROM reached JOIN links ON reached.other_id = links.vec_id
)
SELECT vec_id, (SELECT count(*) FROM links WHERE links.vec_id = reached.vec_id) AS n_links,
       min(other_id) AS component_id, vec_id = min(other_id) AS kept
FROM reached GROUP BY vec_id
"""

EXACT_NEIGHBOURS = """
WITH usable AS (
    SELECT vec_id, embedding::DOUBLE[] AS vector FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
      AND len(list_filter(embedding, lambda x: x <> 0)) > 0
), pairs AS (
    SELECT query.vec_id AS query_id, other.vec_id, list_distance(query.vector, other.vector) AS score
    FROM usable query JOIN usable other ON query.vec_id <> other.vec_id AND len(query.vector) = len(other.vector)
    WHERE query.vec_id % 100 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score, vec_id))::INTEGER AS rank, vec_id, score
FROM pairs QUALIFY rank <= 10
"""

FILTER_INTERACTIONS = r"""
WITH texts AS (
    SELECT doc_id, coalesce(source, '') AS part, coalesce(text, '') AS text,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), verdicts AS (
    SELECT doc_id, part, concat(
        if(len(words) < 50, 'A', ''),
        if(100 * len(list_distinct(words)) < 65 * len(words), 'B', ''),
        if(100 * len(regexp_extract_all(text, '[A-Z]')) > 5 * length(text), 'C', ''),
        if(regexp_matches(text, '[#$%&*|]'), 'D', ''),
        if(doc_id > min(doc_id) OVER (PARTITION BY text), 'E', '')) AS fails
    FROM texts
), kinds AS (
    SELECT part, fails, quality, toxic, count(*) AS docs FROM verdicts LEFT JOIN labels USING (doc_id) GROUP BY ALL
), letters AS (
    SELECT unnest(['A', 'B', 'C', 'D', 'E']) AS x
), steps AS (
    SELECT a.x || b.x || c.x || d.x || e.x AS filter_order, unnest([1, 2, 3, 4, 5]) AS step
    FROM letters a, letters b, letters c, letters d, letters e WHERE list_unique([a.x, b.x, c.x, d.x, e.x]) = 5
), fates AS (
    SELECT *, coalesce(list_filter(range(1, 6), lambda place: contains(fails, filter_order[place]))[1], 6) AS goes_at
    FROM kinds, steps
), counted AS (
    SELECT part, filter_order, step,
           sum(if(goes_at > step, docs, 0))::BIGINT AS kept,
           sum(if(goes_at = step, docs, 0))::BIGINT AS removed,
           sum(if(goes_at < step AND contains(fails, filter_order[step]), docs, 0))::BIGINT AS redundant,
           sum(if(fails = filter_order[step], docs, 0))::BIGINT AS unique_fails,
           sum(if(goes_at = step AND quality = 1, docs, 0))::BIGINT AS good_lost,
           sum(if(goes_at = step AND toxic = 1, docs, 0))::BIGINT AS toxic_lost
    FROM fates GROUP BY ALL
)
SELECT *, (sum(removed) OVER (PARTITION BY part, filter_order[step]))::BIGINT AS shapley FROM counted
"""
