"""Word counting under several tokenizing rules, reducer-style pair sums and a
keyword index over text lines (one row per line in column ``value``)."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tessera.operators import text as ops


def wordcount_whitespace(lines: DataFrame) -> DataFrame:
    """Word count, tokens split on ASCII whitespace."""
    return ops.word_count(lines, "value", "whitespace")


def wordcount_unicode_space(lines: DataFrame) -> DataFrame:
    """Word count, tokens split on any Unicode whitespace."""
    return ops.word_count(lines, "value", "unicode_space")


def wordcount_single_space(lines: DataFrame) -> DataFrame:
    """Word count, lines cut at every single space (empty tokens kept)."""
    return ops.word_count(lines, "value", "single_space")


def wordcount_normalized(lines: DataFrame) -> DataFrame:
    """Word count of lower-cased runs of ``[a-z0-9_]``."""
    return ops.word_count(lines, "value", "normalized")


def top_words(lines: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most frequent non-empty single-space tokens."""
    return ops.top_words(lines, "value", k)


def sum_text_pairs(pairs: DataFrame) -> DataFrame:
    """Sum of valid ``word<TAB>count`` lines per word."""
    return ops.sum_text_pairs(pairs, "value")


def term_index(lines: DataFrame) -> DataFrame:
    """Term frequency of each normalized term in each line."""
    return ops.term_index(lines, "line_id", "value")


def file_keywords(lines: DataFrame) -> DataFrame:
    """The ten terms that best set each text file apart from the others."""
    return ops.distinctive_terms(lines, "file", "value").withColumnRenamed("groups", "files")


# Reference SQL (DuckDB dialect). DuckDB's regular expressions are RE2, so the
# separator classes are spelled out with explicit code points.

WORDCOUNT_WHITESPACE_SQL = r"""
SELECT word, count(*) AS count
FROM (SELECT unnest(regexp_extract_all(value, '[^ \t\n\r\f]+')) AS word FROM text_lines)
GROUP BY word
"""

WORDCOUNT_UNICODE_SPACE_SQL = r"""
SELECT word, count(*) AS count
FROM (SELECT unnest(regexp_extract_all(value,
  '[^\x{0009}-\x{000D}\x{001C}-\x{001F}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+')) AS word
      FROM text_lines)
GROUP BY word
"""

WORDCOUNT_SINGLE_SPACE_SQL = """
SELECT word, count(*) AS count
FROM (SELECT unnest(string_split(value, ' ')) AS word FROM text_lines)
GROUP BY word
"""

WORDCOUNT_NORMALIZED_SQL = """
SELECT word, count(*) AS count
FROM (SELECT unnest(regexp_extract_all(lower(value), '[a-z0-9_]+')) AS word FROM text_lines)
GROUP BY word
"""

TOP_WORDS_SQL = """
SELECT word, count(*) AS count
FROM (SELECT unnest(string_split(value, ' ')) AS word FROM text_lines)
WHERE word <> '' GROUP BY word ORDER BY count DESC, word LIMIT 20
"""

SUM_TEXT_PAIRS_SQL = r"""
SELECT word, CAST(sum(n) AS BIGINT) AS count FROM (
  SELECT split_part(value, chr(9), 1) AS word,
         CAST(trim(substr(value, strpos(value, chr(9)) + 1), ' ') AS BIGINT) AS n
  FROM word_pairs
  WHERE strpos(value, chr(9)) > 0
    AND regexp_matches(substr(value, strpos(value, chr(9)) + 1), '^ *[+-]?[0-9]+ *$')
) GROUP BY word
"""

TERM_INDEX_SQL = """
SELECT term, line_id, count(*) AS tf
FROM (SELECT line_id, unnest(regexp_extract_all(lower(value), '[a-z0-9_]+')) AS term FROM text_lines)
GROUP BY term, line_id
"""

FILE_KEYWORDS_SQL = """
WITH t AS (SELECT file, unnest(regexp_extract_all(lower(value), '[a-z0-9_]+')) AS term FROM text_lines),
c AS (SELECT file, term, count(*) AS tf FROM t GROUP BY file, term),
s AS (
  SELECT file, term, tf, count(*) OVER (PARTITION BY term) AS files,
         round(tf * ln((SELECT count(DISTINCT file) FROM text_lines) / count(*) OVER (PARTITION BY term)), 6) AS score FROM c),
r AS (SELECT file, CAST(row_number() OVER (PARTITION BY file ORDER BY score DESC, term) AS INT) AS rank, term, tf, files, score FROM s WHERE score > 0)
SELECT * FROM r WHERE rank <= 10
"""
