"""Constants that define the analysis, used as parameter defaults."""

from __future__ import annotations

import datetime as _dt

UTC = _dt.timezone.utc

# Tags are stored as one string joined by this separator.
TAG_SEP = "|"
# Spark's split() takes a regular expression, so the separator is escaped.
TAG_SEP_RE = "[|]"

# The 58 language tags followed by the monthly and yearly counts, in their
# canonical order.
LANGUAGES = (
    "python", "javascript", "java", "c#", "c++", "c", "typescript", "php", "ruby",
    "swift", "kotlin", "rust", "go", "scala", "r", "matlab", "dart", "lua",
    "haskell", "elixir", "clojure", "erlang", "julia", "html", "css", "sass", "less",
    "sql", "plsql", "tsql", "perl", "cobol", "fortran", "pascal", "delphi", "vba",
    "vb.net", "visual-basic", "assembly", "actionscript", "flash", "coffeescript",
    "objective-c", "f#", "groovy", "smalltalk", "lisp", "scheme", "prolog", "ada",
    "forth", "bash", "powershell", "shell", "apex", "abap", "labview", "ocaml",
)

# The seven languages watched around AI model releases.
FOCUS_LANGUAGES = ("python", "javascript", "java", "c#", "r", "scala", "rust")

# The six core columns shared by every question table, in order.
CORE_COLUMNS = ("id", "title", "creation_date", "tags", "score", "answer_count")

# The ten columns of the history snapshot, in order.
HISTORY_COLUMNS = (
    "id", "title", "creation_date", "tags", "answer_count", "comment_count",
    "favorite_count", "score", "accepted_answer_id", "last_activity_date",
)

# The six keys a question item must carry for the strict rule.
ITEM_KEYS = ("question_id", "title", "creation_date", "tags", "score", "answer_count")


def utc(y: int, m: int = 1, d: int = 1, hh: int = 0, mm: int = 0, ss: int = 0) -> _dt.datetime:
    """An aware UTC datetime; Spark turns it into the right instant whatever the session zone."""
    return _dt.datetime(y, m, d, hh, mm, ss, tzinfo=UTC)


HISTORY_SINCE = utc(2008, 1, 1)          # the history snapshot starts here, inclusive
DAILY_SINCE = _dt.date(2017, 1, 1)       # daily volume and python series floor
FOCUS_SINCE = _dt.date(2020, 1, 1)       # focus-language series floor
BACKFILL_START = utc(2022, 9, 25, 5, 56, 32)   # backfill creation range, inclusive
BACKFILL_END = utc(2026, 6, 17, 8, 55, 10)
EXPORT_START = _dt.date(2022, 9, 1)      # bulk export range [start, end)
EXPORT_END = _dt.date(2026, 6, 17)
RELEASE_DATE = _dt.date(2022, 11, 30)    # public release of a popular AI chat model

# Epoch seconds for 0001-01-01T00:00:00Z and 9999-12-31T23:59:59Z: the range of
# timestamps Spark can hold.
MIN_EPOCH = -62135596800
MAX_EPOCH = 253402300799

# Event type of a code push.
PUSH_EVENT = "PushEvent"
