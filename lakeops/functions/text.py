"""Text cleaning expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters Python's str.strip() treats as white space (str.isspace()):
# tab, LF, VT, FF, CR, the four information separators U+001C-U+001F, space,
# NEL U+0085, NBSP U+00A0, OGHAM SPACE MARK U+1680, U+2000-U+200A,
# LINE/PARAGRAPH SEPARATOR U+2028/U+2029, U+202F, U+205F and IDEOGRAPHIC SPACE U+3000.
_UNICODE_SPACE = (
    r"\x{0009}-\x{000D}\x{001C}-\x{0020}\x{0085}\x{00A0}\x{1680}"
    r"\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"
)
_OUTER_SPACE = f"^[{_UNICODE_SPACE}]+|[{_UNICODE_SPACE}]+$"


def strip_space(col: Column) -> Column:
    """Remove leading and trailing Unicode white space (not only ASCII spaces)."""
    return F.regexp_replace(col, _OUTER_SPACE, "")


def single_spaces(col: Column) -> Column:
    """Each run of Unicode white space as one space."""
    return F.regexp_replace(col, f"[{_UNICODE_SPACE}]+", " ")


def decode_utf8_lenient(col: Column) -> Column:
    """Decode bytes as UTF-8, each invalid sequence becoming U+FFFD."""
    return F.make_valid_utf8(col.cast("string"))


def clean_code_text(content: Column) -> Column:
    """Decode a code member: lenient UTF-8, every U+FEFF removed, outer white space stripped."""
    return strip_space(F.regexp_replace(decode_utf8_lenient(content), "\\x{FEFF}", ""))


def normalize_status(col: Column) -> Column:
    """Upper-case a check status after trimming outer white space."""
    return F.upper(strip_space(col))


def contains_ci(text: Column, fragment: Column) -> Column:
    """Case-insensitive literal substring test (no wildcards; spaces count)."""
    return F.contains(F.lower(text), F.lower(fragment))
