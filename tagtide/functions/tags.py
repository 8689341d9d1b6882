"""Expressions over the stored tag string (tags joined by '|')."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from tagtide.config import TAG_SEP, TAG_SEP_RE


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def tag_list(tags: str | Column = "tags") -> Column:
    """Split on the literal '|': NULL gives NULL, '' gives [''], repeats are kept."""
    return F.split(_c(tags), TAG_SEP_RE)


def tag_set(tags: str | Column = "tags") -> Column:
    """Distinct non-empty elements, sorted in byte order; NULL tags give []."""
    elems = F.filter(tag_list(tags), lambda x: x != F.lit(""))
    return F.coalesce(F.array_sort(F.array_distinct(elems)), F.array().cast("array<string>"))


def join_tags(tags: str | Column) -> Column:
    """Join a list with '|'; null elements are skipped and [] gives ''."""
    return F.array_join(_c(tags), TAG_SEP)


def lit_array(values: Iterable[str]) -> Column:
    return F.array(*[F.lit(v) for v in values])


def carries_any(tags: str | Column, wanted: Iterable[str]) -> Column:
    """True when some element equals a wanted tag exactly; false for NULL tags."""
    return F.coalesce(F.arrays_overlap(tag_list(tags), lit_array(wanted)), F.lit(False))


def is_brace(tags: str | Column = "tags") -> Column:
    """A list stored as '{a,b}' by an older loader."""
    t = _c(tags)
    return t.startswith("{") & t.endswith("}")


def repair_brace(tags: str | Column = "tags") -> Column:
    """'{a,b}' -> 'a|b' with elements unchanged; '{}' gives ''."""
    t = _c(tags)
    inner = t.substr(F.lit(2), F.length(t) - F.lit(2))
    return F.replace(inner, F.lit(","), F.lit(TAG_SEP))
