"""DuckDB SQL reference implementations of corpus queries, independent of the Spark code."""

URL_VERDICTS_SQL = """
    WITH rules (rule_host, rule_path, verdict) AS (
        VALUES ('org', '/', 'allow'), ('example.org', '/es/', 'block'),
               ('example.org', '/en/1', 'block'), ('com', '/fr/', 'allow'), ('com', '/de/', 'block')
    ), urls AS (
        SELECT row_number() OVER () AS row_no, page_id,
               translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                         'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
               regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
        FROM pages
    )
    SELECT page_id, host, path, rule_host || rule_path AS rule,
           coalesce(verdict, 'allow') AS verdict
    FROM urls LEFT JOIN rules
      ON ends_with('.' || host, '.' || rule_host) AND starts_with(path, rule_path)
    QUALIFY row_number() OVER (PARTITION BY row_no ORDER BY length(rule) DESC) = 1"""

# The rule verdicts, excluding the columns that depend on the learned rules.
BASE_CHECKS_SQL = r"""
    WITH texts AS (
        SELECT row_number() OVER () AS row_no, doc_id, coalesce(text, '') AS body,
               regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
               list_filter(string_split(body, chr(10)),
                           lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
        FROM documents
    ), runs AS (
        SELECT row_no, place,
               word || ' ' || lead(word) OVER own || ' ' || lead(word, 2) OVER own AS run
        FROM (SELECT row_no, unnest(words) AS word, unnest(range(len(words))) AS place FROM texts)
        WINDOW own AS (PARTITION BY row_no ORDER BY place)
    ), repeated AS (
        SELECT row_no, count(DISTINCT place + shift) AS covered
        FROM (FROM runs WHERE run IS NOT NULL QUALIFY count(*) OVER (PARTITION BY row_no, run) > 1),
             range(3) shifts (shift)
        GROUP BY row_no
    )
    SELECT doc_id, len(words) AS n_words,
           length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
           len(lines) - len(list_distinct(lines)) AS n_dup_lines,
           coalesce(covered, 0) AS n_repeat_words,
           n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
    FROM texts LEFT JOIN repeated USING (row_no)"""
