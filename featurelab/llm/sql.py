"""Brute-force DuckDB reference queries for some of the corpus jobs, used in tests on small tables."""

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"

WORDS_LEFT_AFTER_SUBSTRING_DEDUP = f"""
WITH worded AS (SELECT doc_id, regexp_extract_all(coalesce(text, ''), '{_WORD_PATTERN}') AS words FROM documents),
placed AS (SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place, len(words) AS n FROM worded),
windows AS (
  SELECT *, CASE WHEN place + 50 <= n THEN string_agg(word, ' ') OVER ahead END AS content
  FROM placed WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING)),
judged AS (SELECT *, content IS NOT NULL AND min(doc_id) OVER (PARTITION BY content) < doc_id AS repeats FROM windows),
covered AS (
  SELECT doc_id, place, word, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 49 PRECEDING) AS removed
  FROM judged)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM worded LEFT JOIN covered USING (doc_id) GROUP BY doc_id
"""

NEAR_DUPLICATE_COMPONENTS = f"""
WITH RECURSIVE lowered AS (
  SELECT doc_id, translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
  FROM documents),
worded AS (SELECT doc_id, regexp_extract_all(text, '{_WORD_PATTERN}') AS words FROM lowered),
placed AS (SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place, len(words) AS n FROM worded),
windows AS (
  SELECT *, string_agg(word, ' ') OVER ahead AS shingle
  FROM placed WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)),
shingles AS MATERIALIZED (SELECT DISTINCT doc_id, shingle FROM windows WHERE place + 5 <= n OR place = 0),
sizes AS MATERIALIZED (SELECT doc_id, count(shingle) AS n FROM worded LEFT JOIN shingles USING (doc_id) GROUP BY ALL),
shared AS (
  SELECT a.doc_id AS a, b.doc_id AS b, count(*) AS n FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL),
links AS MATERIALIZED (
  SELECT a, b FROM shared JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
  WHERE 100 * shared.n >= 75 * (x.n + y.n - shared.n)),
reach (doc_id, other) AS (
  SELECT doc_id, doc_id FROM sizes UNION SELECT doc_id, b FROM reach JOIN links ON a = other)
SELECT doc_id, n AS n_shingles, min(other) AS component_id, doc_id = min(other) AS kept
FROM sizes JOIN reach USING (doc_id) GROUP BY doc_id, n
"""

SIMILAR_EMBEDDING_COMPONENTS = """
WITH RECURSIVE usable AS MATERIALIZED (
  SELECT vec_id, label, embedding::DOUBLE[] AS vector FROM embeddings
  WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
    AND len(list_filter(embedding, lambda x: x <> 0)) > 0),
comparable AS MATERIALIZED (
  SELECT x.vec_id AS a, y.vec_id AS b, x.vector AS u, y.vector AS v
  FROM usable x JOIN usable y ON x.label = y.label AND len(x.vector) = len(y.vector) AND x.vec_id <> y.vec_id),
links AS MATERIALIZED (SELECT a, b FROM comparable WHERE list_cosine_similarity(u, v) >= 0.93),
reach (vec_id, other) AS (
  SELECT vec_id, vec_id FROM embeddings UNION SELECT vec_id, b FROM reach JOIN links ON a = other)
SELECT vec_id, (SELECT count(*) FROM links WHERE a = vec_id) AS n_links, min(other) AS component_id,
       vec_id = min(other) AS kept
FROM reach GROUP BY vec_id
"""

_URL_PATTERN = r"^\s*(?:(?:[A-Za-z][A-Za-z0-9+.-]*:)?//)?(?:[^/?#]*@)?(\[[^\]/]*\]|[^/?#:\s]*)[^/?#]*([^?#\s]*)"


def _host_and_path(url: str) -> str:
    host, path = (
        f"regexp_extract({url}, '{_URL_PATTERN}', {group})" for group in (1, 2)
    )
    return f"trim(lower({host}), '*.') AS host, rtrim(regexp_replace({path}, '/+', '/', 'g'), '/') AS path"


CAPTURES_EVALUATED_AT_FETCH_TIME = f"""
WITH entries AS (
  SELECT {_host_and_path("pattern")}, listed_at, lower(trim(action)) AS verb,
         list_position(['remove', 'allow', 'block'], verb) AS strength
  FROM list_entries),
changes AS (
  SELECT host, path, listed_at AS valid_from, arg_max(verb, strength) AS action
  FROM entries WHERE host <> '' AND listed_at IS NOT NULL AND strength > 0 GROUP BY ALL),
intervals AS (SELECT *, lead(valid_from) OVER (PARTITION BY host, path ORDER BY valid_from) AS valid_to FROM changes),
fetches AS (SELECT DISTINCT url, fetched_at, {_host_and_path("url")} FROM captures),
deciding AS (
  SELECT url, fetched_at, i.host || i.path AS rule, action, valid_from, valid_to
  FROM fetches f JOIN intervals i
    ON (f.host = i.host OR (ends_with(f.host, '.' || i.host) AND NOT regexp_full_match(f.host, '[0-9.]+')))
    AND starts_with(f.path || '/', i.path || '/')
    AND action <> 'remove' AND fetched_at >= valid_from AND (valid_to IS NULL OR fetched_at < valid_to)
  QUALIFY row_number() OVER (PARTITION BY url, fetched_at ORDER BY length(i.host) DESC, length(i.path) DESC) = 1)
SELECT captures.*, coalesce(action = 'block', false) AS blocked, rule, action, valid_from, valid_to
FROM captures LEFT JOIN deciding USING (url, fetched_at)
"""
