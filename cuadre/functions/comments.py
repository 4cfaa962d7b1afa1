"""Parse days worked and tags from free-text transaction comments."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from cuadre.functions.text import WHITE_SPACE_CLASS, finite_number, strip

DAYS_PHRASE = "dias trabajados"

# Tag that names a companion. Its value is a single word, whereas other tags take the rest of the line.
WORD_TAG = "C/"

_TAG_KEY_PATTERN = rf"\A([^{WHITE_SPACE_CLASS}/]++/)[{WHITE_SPACE_CLASS}]++"


def _normalize_comment(comment: Column) -> Column:
    """Replace ``í`` with ``i``, then lowercase. ``DÍAS`` keeps its accent, so it does not match ``DAYS_PHRASE``."""
    return F.lower(F.replace(comment, F.lit("í"), F.lit("i")))


def mentions_days(comment: Column) -> Column:
    """Return whether the normalised comment contains ``DAYS_PHRASE``."""
    return _normalize_comment(comment).contains(DAYS_PHRASE)


def parse_days_worked(comment: Column) -> Column:
    """Parse the number before or after ``DAYS_PHRASE``; return null if the comment contains anything else."""
    remainder = strip(F.replace(_normalize_comment(comment), F.lit(DAYS_PHRASE)))
    return F.when(mentions_days(comment), finite_number(remainder))


def has_invalid_days(comment: Column) -> Column:
    """Return whether the comment contains ``DAYS_PHRASE`` but cannot be parsed as days worked."""
    return F.when(
        mentions_days(comment), parse_days_worked(comment).isNull()
    ).otherwise(False)


def tag_key(comment: Column) -> Column:
    """Extract the key (including the slash) of a stripped comment's leading ``key/ value`` tag, or null if absent."""
    return F.nullif(F.regexp_extract(comment, _TAG_KEY_PATTERN, 1), F.lit(""))


def tag_kind(key: Column) -> Column:
    """Return the tag's value type: ``word``, ``text``, or ``none`` if there is no tag."""
    return F.when(key.isNull(), "none").when(key == WORD_TAG, "word").otherwise("text")


def word_after_key(comment: Column) -> Column:
    """Extract the first word after the tag key."""
    return F.regexp_extract(
        comment, rf"{_TAG_KEY_PATTERN}([^{WHITE_SPACE_CLASS}]++)", 2
    )


def line_after_key(comment: Column) -> Column:
    """Extract the text after the tag key, up to the next line feed."""
    return F.regexp_extract(comment, rf"{_TAG_KEY_PATTERN}([^\n]++)", 2)
