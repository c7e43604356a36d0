"""Simple DuckDB reference queries for the exactly computable results of :mod:`daymark.llm.queries`."""

from daymark.llm.expressions import WORD

_WORDS = f"regexp_extract_all(coalesce(text, ''), '{WORD}')"
_LOWER_TEXT = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_LOWER_WORDS = f"regexp_extract_all({_LOWER_TEXT}, '{WORD}')"

# The columns of ``quality_verdicts`` that do not depend on a model.
TEXT_MEASURES_SQL = f"""
WITH split AS (
    SELECT row_number() OVER () AS place, doc_id, coalesce(text, '') AS whole, {_WORDS} AS words,
        [line FOR line IN string_split(whole, chr(10)) IF regexp_matches(line, '{WORD}')] AS lines
    FROM documents
),
placed AS (SELECT place, unnest(words) AS word, generate_subscripts(words, 1) AS i FROM split),
windows AS (
    SELECT place, i, word || ' ' || lead(word, 1) OVER onward || ' ' || lead(word, 2) OVER onward AS three
    FROM placed WINDOW onward AS (PARTITION BY place ORDER BY i)
),
twice AS (FROM windows QUALIFY count(three) OVER (PARTITION BY place, three) > 1),
repeats AS (SELECT place, count(DISTINCT i + step) AS repeated FROM twice, range(3) AS steps(step) GROUP BY place)
SELECT doc_id, len(words) AS n_words, coalesce(list_sum([length(word) FOR word IN words]), 0)::BIGINT AS word_chars,
    len(regexp_extract_all(whole, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(repeated, 0) AS n_repeat_words, n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM split LEFT JOIN repeats USING (place)
"""

# The columns of ``attention_scores`` that come from the unigram model. A space represents the end token. DuckDB has
# no CRC-32 function, so a ``folds`` table must supply each document's ``held_out`` flag.
WORD_SCORES_SQL = f"""
WITH numbered AS (SELECT row_number() OVER () AS place, * FROM documents JOIN folds USING (doc_id)),
tokens AS (SELECT place, doc_id, held_out, unnest(list_append({_LOWER_WORDS}, ' ')) AS token FROM numbered),
counts AS (SELECT token, count(*) AS c FROM tokens WHERE NOT held_out GROUP BY token),
totals AS (SELECT coalesce(sum(c), 0)::BIGINT AS train_tokens, count(*) AS kinds FROM counts)
SELECT doc_id, held_out, count(*) AS n_tokens, count(c) AS n_known, train_tokens,
    fsum(log10((coalesce(c, 0) + 0.1) / (train_tokens + 0.1 * (kinds + 1)))) AS base_score
FROM tokens LEFT JOIN counts USING (token), totals GROUP BY place, doc_id, held_out, train_tokens
"""

DUPLICATE_GROUPS_SQL = f"""
WITH RECURSIVE split AS (SELECT doc_id, {_LOWER_WORDS} AS words FROM documents),
shingles AS (
    SELECT DISTINCT doc_id, concat_ws(' ', word, following) AS shingle
    FROM (SELECT doc_id, len(words) AS n, unnest(words) AS word, unnest(words[2:]) AS following FROM split)
    WHERE following IS NOT NULL OR n = 1
),
sized AS (SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles),
links AS (
    SELECT a.doc_id AS one, b.doc_id AS other FROM sized AS a JOIN sized AS b USING (shingle)
    GROUP BY one, other, a.size, b.size HAVING 100 * count(*) >= 80 * (a.size + b.size - count(*))
),
reached(doc_id, found) AS (
    SELECT doc_id, doc_id FROM documents UNION SELECT doc_id, other FROM reached JOIN links ON one = found
)
SELECT doc_id, (SELECT count(*) FROM shingles WHERE shingles.doc_id = reached.doc_id) AS n_shingles,
    min(found) AS component_id, doc_id = component_id AS kept
FROM reached GROUP BY doc_id
"""
