"""Tokenizers as Column expressions returning ``ARRAY<STRING>``.

Each runs inside whole-stage code generation; none calls Python.

* ``whitespace_tokens``: maximal runs of characters other than space, tab,
  line feed, carriage return and form feed. A no-break space is part of a token.
* ``unicode_space_tokens``: maximal runs of characters other than any Unicode
  whitespace, so a no-break space splits.
* ``single_space_tokens``: cut at every U+0020; empty tokens are kept, so a line
  with k spaces gives k + 1 tokens.
* ``normalized_tokens``: lower-case, then maximal runs of ``[a-z0-9_]``; every
  other character, accented letters included, separates tokens.
* ``normalized_unicode_tokens``: the same with Unicode letters and digits kept.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Separators of the ASCII whitespace tokenizer: space, tab, line feed, carriage
# return, form feed.
ASCII_WHITESPACE = " \\t\\n\\r\\f"

# Separators of the Unicode whitespace tokenizer (the characters Python's
# str.split() splits on): U+0009..U+000D, U+001C..U+001F, U+0020, U+0085,
# U+00A0, U+1680, U+2000..U+200A, U+2028, U+2029, U+202F, U+205F, U+3000.
UNICODE_WHITESPACE = (
    "\\x{0009}-\\x{000D}\\x{001C}-\\x{001F}\\x{0020}\\x{0085}\\x{00A0}\\x{1680}"
    "\\x{2000}-\\x{200A}\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}"
)

# English stop words dropped by the stop-word filter, compared ignoring case.
STOP_WORDS = ("the", "a", "an", "and", "or", "is", "are")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def whitespace_tokens(c: Column | str) -> Column:
    return F.regexp_extract_all(_col(c), F.lit(f"[^{ASCII_WHITESPACE}]+"), 0)


def unicode_space_tokens(c: Column | str) -> Column:
    return F.regexp_extract_all(_col(c), F.lit(f"[^{UNICODE_WHITESPACE}]+"), 0)


def single_space_tokens(c: Column | str) -> Column:
    return F.split(_col(c), " ", -1)


def nonempty_single_space_tokens(c: Column | str) -> Column:
    return F.filter(single_space_tokens(c), lambda t: t != F.lit(""))


def normalized_tokens(c: Column | str) -> Column:
    return F.regexp_extract_all(F.lower(_col(c)), F.lit("[a-z0-9_]+"), 0)


def normalized_unicode_tokens(c: Column | str) -> Column:
    """Lower-case, then maximal runs of Unicode letters, digits and underscore,
    so accented words stay whole ('café' stays 'café')."""
    return F.regexp_extract_all(F.lower(_col(c)), F.lit("[\\p{L}\\p{Nd}_]+"), 0)


TOKENIZERS = {
    "whitespace": whitespace_tokens,
    "unicode_space": unicode_space_tokens,
    "single_space": single_space_tokens,
    "single_space_nonempty": nonempty_single_space_tokens,
    "normalized": normalized_tokens,
    "normalized_unicode": normalized_unicode_tokens,
}


def tokens(c: Column | str, mode: str) -> Column:
    """Tokens of ``c`` under the named tokenizer (see ``TOKENIZERS``)."""
    return TOKENIZERS[mode](c)


def is_stop_word(word: Column | str) -> Column:
    return F.lower(_col(word)).isin(*STOP_WORDS)
