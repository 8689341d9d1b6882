"""The history snapshot table."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame

from tagtide.config import HISTORY_SINCE
from tagtide.operators.questions import select_history
from tagtide.sinks.tables import materialize


def snapshot_history(posts: DataFrame, target: str, since: _dt.datetime = HISTORY_SINCE) -> int:
    """Create or replace the history table at ``target``: questions created on or after ``since``."""
    return materialize(select_history(posts, since), target)
