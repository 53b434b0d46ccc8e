"""Column expressions for cleaning and normalizing free text."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F


def null_if_empty(text: Column | str) -> Column:
    """Replace empty strings with null; whitespace-only strings are preserved."""
    return F.nullif(text, F.lit(""))


def null_if_blank(text: Column) -> Column:
    """Return null for strings that are empty or all Unicode whitespace; leave others untrimmed."""
    return F.when(text.rlike(r"(?U)\S"), text)


def lower_ascii(text: Column | str) -> Column:
    """Lowercase only A-Z, so the result is independent of locale and Unicode version."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def normalize_name(name: Column | str) -> Column:
    """Lowercase ASCII letters, collapse repeated spaces and trim the name."""
    return F.trim(F.regexp_replace(lower_ascii(name), " +", " "))


def join_notes(headlines: Column | str) -> Column:
    """Concatenate an array of headlines with newlines; return null if the result is blank."""
    return null_if_blank(F.array_join(headlines, "\n"))
