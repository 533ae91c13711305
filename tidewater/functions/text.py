"""Normalisation of the free-text alert fields.

Rule names, severities and tags arrive in mixed case with stray white space;
these expressions fold them so that one value is not split into several.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidewater.functions.columns import as_column

# The severities an alert may carry; anything else normalises to NULL.
SEVERITY_LEVELS = ("low", "medium", "high", "critical")


def strip_space(text) -> Column:
    """Remove leading and trailing white space (tabs and line breaks too, unlike ``trim``)."""
    return F.regexp_replace(as_column(text), r"^\s+|\s+$", "")


def normalise_rule(text) -> Column:
    """Trimmed, lower-cased, inner white-space runs made one space; empty gives NULL."""
    folded = F.regexp_replace(F.lower(strip_space(text)), r"\s+", " ")
    return F.when(folded != "", folded)


def normalise_severity(text) -> Column:
    """Trimmed and lower-cased; values outside :data:`SEVERITY_LEVELS` give NULL."""
    folded = F.lower(strip_space(text))
    return F.when(folded.isin(*SEVERITY_LEVELS), folded)


def fold_text(text) -> Column:
    """Trimmed and lower-cased, nothing else (host names, verdicts)."""
    return F.lower(strip_space(text))


def normalise_tags(tags) -> Column:
    """Each tag trimmed and lower-cased; empty and NULL tags dropped; distinct; sorted.

    A NULL list stays NULL and an empty list stays empty.
    """
    folded = F.transform(as_column(tags), lambda t: F.lower(strip_space(t)))
    kept = F.filter(folded, lambda t: t.isNotNull() & (t != ""))
    return F.array_sort(F.array_distinct(kept))


def clean_message(text) -> Column:
    """Message with surrounding white space removed; empty gives NULL."""
    stripped = strip_space(text)
    return F.when(stripped != "", stripped)


def strip_address(text) -> Column:
    """An address trimmed of white space; NULL or empty gives NULL."""
    stripped = strip_space(text)
    return F.when(stripped != "", stripped)
