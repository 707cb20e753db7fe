"""Social-media text cleaning. Each function makes one left-to-right pass, preserves nulls and does not trim."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Use Unicode character classes, because Java's \s and \w match only ASCII.
SPACE = r"\p{IsWhite_Space}"
NON_SPACE = r"\P{IsWhite_Space}"
WORD_CHARACTERS = r"\p{L}\p{N}_"

_HASHTAG = f"#([{WORD_CHARACTERS}]++)"
_USER_NAME = "[A-Za-z][A-Za-z0-9_-]++"
_LINK_MARKER = "[link]"


def lowercase(text: Column) -> Column:
    """Lowercase text using Unicode rules. Without the collation, Spark would use the JVM's locale."""
    return F.collate(F.lower(F.collate(text, "UNICODE")), "UTF8_BINARY")


def strip_links(text: Column, edge_trim: bool = False) -> Column:
    """Remove URLs, shortened links and the '[link]' marker.

    With `edge_trim`, the marker's characters are trimmed from both ends instead, even if they are part of a word.
    """
    text = F.regexp_replace(text, f"http{NON_SPACE}++", "")
    text = F.regexp_replace(text, rf"bit[^\n]ly/{NON_SPACE}++", "")
    return (
        F.btrim(text, F.lit(_LINK_MARKER))
        if edge_trim
        else F.replace(text, F.lit(_LINK_MARKER))
    )


def strip_html(text: Column, escaped: bool = False) -> Column:
    """Remove each '<' through the next '>' on the same line. With `escaped`, also remove tags like '&lt;b&gt;'."""
    if escaped:
        text = F.regexp_replace(text, "&lt;/?[a-z]++&gt;", "")
    # The second alternative skips an unclosed tag, which would otherwise be rescanned for every '<'.
    return F.regexp_replace(text, r"<[^>\n]*+>|(<[^>\n]*+)", "$1")


def strip_underscores(text: Column) -> Column:
    """Remove underscores, joining the text on either side."""
    return F.replace(text, F.lit("_"))


def blank_punctuation(text: Column) -> Column:
    """Replace each character other than a letter, number, '_' or whitespace with a single space."""
    return F.regexp_replace(text, f"[^{WORD_CHARACTERS}{SPACE}]", " ")


def blank_literal(text: Column, literal: str) -> Column:
    """Replace each occurrence of a literal string with a single space."""
    return F.replace(text, F.lit(literal), F.lit(" "))


def extract_hashtags(text: Column) -> Column:
    """Extract hashtags without the '#', preserving order, case and duplicates."""
    return F.regexp_extract_all(text, F.lit(_HASHTAG), 1)


def distinct_hashtags(text: Column) -> Column:
    """Extract hashtags, lowercased and deduplicated."""
    return F.array_distinct(F.transform(extract_hashtags(text), lowercase))


def strip_hashtags(text: Column) -> Column:
    """Remove hashtags, including both the '#' and the word."""
    return F.regexp_replace(text, _HASHTAG, "")


def strip_forum_handles(text: Column) -> Column:
    """Remove 'u/name' handles, even inside a word."""
    return F.regexp_replace(text, f"u/{_USER_NAME}", "")


def strip_mentions(text: Column) -> Column:
    """Remove '@name' mentions, even inside an email address."""
    return F.regexp_replace(text, f"@{_USER_NAME}", "")


def ascii_only(text: Column) -> Column:
    """Remove all non-ASCII characters."""
    return F.regexp_replace(text, r"\P{ASCII}++", "")


def split_words(text: Column) -> Column:
    """Split text on whitespace into non-empty tokens."""
    return F.regexp_extract_all(text, F.lit(f"{NON_SPACE}++"), 0)


def extract_letter_runs(text: Column) -> Column:
    """Extract runs of consecutive Unicode letters."""
    return F.regexp_extract_all(text, F.lit(r"\p{L}++"), 0)


def is_number(token: Column) -> Column:
    """Check whether a token contains only Unicode numeric characters."""
    return token.rlike(r"^\p{N}++\z")
