"""Text cleanup and normalization."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode whitespace and the separators U+001C to U+001F. Spark's `trim` removes only U+0020.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def strip(text: Column | str) -> Column:
    """Remove leading and trailing whitespace."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def blank_to_null(text: Column | str) -> Column:
    """Strip whitespace and convert empty strings to null."""
    # Inside a lambda function, `nullif` would evaluate its argument twice.
    return F.get(F.array_remove(F.array(strip(text)), ""), 0)


def normalize_email(email: Column | str) -> Column:
    """Strip and lowercase an email address for comparison, returning null if it is blank."""
    return F.lower(blank_to_null(email))


def is_full_match(text: Column, pattern: str) -> Column:
    """Check that all of `text` matches `pattern`. Unlike `$`, a trailing newline is not ignored."""
    return text.rlike(rf"\A(?:{pattern})\z")
