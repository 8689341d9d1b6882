"""Row-level plan helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def evaluate_once(df: DataFrame) -> DataFrame:
    """The same rows, emitted through a one-row generator (``inline`` of a one-element array).

    Catalyst pushes a filter below a projection by substituting the
    projection's expressions into the condition, so an expensive column (a JSON
    parse) ends up evaluated again in the filter.  Filters cannot be pushed
    through a generator, so columns computed below it are evaluated once.
    """
    return df.select(F.inline(F.array(F.struct(*[F.col(c) for c in df.columns]))))
