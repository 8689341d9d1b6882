"""Validation rules for question items and the choice of a question's first version.

Two rules exist.  The *strict* rule of the daily load wants all six keys; the
*lenient* rule of the backfill fills absent fields with defaults.  Both judge
one row at a time and give a ``reject_reason`` instead of failing the job, so
one bad message never costs a batch.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagtide.config import BACKFILL_END, BACKFILL_START, CORE_COLUMNS, ITEM_KEYS
from tagtide.functions import json as J
from tagtide.functions.rows import evaluate_once
from tagtide.functions.tags import join_tags
from tagtide.functions.time import epoch_in_range, epoch_to_ts, start_of

STRICT_REASONS = ("malformed", "missing_keys", "bad_type", "null_id", "null_date", "bad_date")
LENIENT_REASONS = ("bad_type", "null_id", "null_date", "null_tags", "null_tag", "bad_date",
                   "out_of_range")

_INTEGER_KEYS = ("question_id", "creation_date", "score", "answer_count")


def _kinds(df: DataFrame, v: str, root: str) -> DataFrame:
    for k in ITEM_KEYS:
        df = df.withColumn(f"_k_{k}", J.kind(v, k, root))
    return df


def _wrong_type() -> Column:
    """Some key holds a non-null value of the wrong JSON type (absent keys pass)."""
    def bad(key: str, ok: Column) -> Column:
        k = F.col(f"_k_{key}")
        return k.isNotNull() & (k != F.lit("VOID")) & ~ok
    checks = [bad(k, J.is_integer(F.col(f"_k_{k}"))) for k in _INTEGER_KEYS]
    checks.append(bad("title", J.is_string(F.col("_k_title"))))
    checks.append(bad("tags", J.is_string_list(F.col("_k_tags"))))
    out = checks[0]
    for c in checks[1:]:
        out = out | c
    return out


def _reason(pairs: Sequence[tuple[str, Column]]) -> Column:
    expr = None
    for name, cond in pairs:
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr


def _typed(v: str, root: str) -> dict[str, Column]:
    types = {"question_id": "bigint", "title": "string", "creation_date": "bigint", "tags": "array<string>",
             "score": "bigint", "answer_count": "bigint"}
    return {k: J.get(v, k, t, root) for k, t in types.items()}


def _finish(df: DataFrame, core: dict[str, Column], keep: Sequence[str]) -> DataFrame:
    """The judged rows; later filters on ``reject_reason`` must not re-run the rule.

    ``evaluate_once`` keeps such filters above the judgement, which would
    otherwise be substituted into them, JSON parse included.
    """
    ok = F.col("reject_reason").isNull()
    cols = [F.col(c) for c in keep]
    cols += [F.when(ok, core[c]).alias(c) for c in CORE_COLUMNS]
    cols.append(F.col("reject_reason"))
    return evaluate_once(df.select(*cols))


def strict_rule(df: DataFrame, v: str, keep: Sequence[str], root: str = J.ITEM) -> DataFrame:
    """The daily load's rule over a VARIANT column ``v`` (its value at path ``root``).

    First failing check: malformed (not one JSON object), missing_keys, bad_type,
    null_id, null_date, bad_date (epoch outside years 1-9999).  Accepted rows get
    the six core columns: tags joined by '|' skipping null elements ([] gives '',
    null gives NULL) and counts kept NULL when null.  Rejected rows get NULL core
    columns.  ``keep`` lists input columns carried through.
    """
    d = _kinds(df, v, root)
    t = _typed(v, root)
    missing = F.lit(False)
    for k in ITEM_KEYS:
        missing = missing | F.col(f"_k_{k}").isNull()
    reason = _reason([
        ("malformed", ~J.is_object(v, root)),
        ("missing_keys", missing),
        ("bad_type", _wrong_type()),
        ("null_id", F.col("_k_question_id") == "VOID"),
        ("null_date", F.col("_k_creation_date") == "VOID"),
        ("bad_date", ~epoch_in_range(t["creation_date"])),
    ])
    d = d.withColumn("reject_reason", reason)
    core = {
        "id": t["question_id"],
        "title": t["title"],
        "creation_date": epoch_to_ts(t["creation_date"]),
        "tags": join_tags(t["tags"]),
        "score": t["score"],
        "answer_count": t["answer_count"],
    }
    return _finish(d, core, keep)


def lenient_rule(df: DataFrame, v: str, keep: Sequence[str],
                 start=BACKFILL_START, end=BACKFILL_END, root: str = J.ITEM) -> DataFrame:
    """The backfill's rule over a VARIANT column ``v`` (its value at path ``root``).

    First failing check: bad_type, null_id (absent or null), null_date (absent or
    null), null_tags (explicit null), null_tag (a null element), bad_date, and
    out_of_range (creation outside ``start``..``end``, both inclusive).  Absent
    tags give '', absent score or answer_count give 0, absent title gives NULL;
    explicit null counts stay NULL.
    """
    d = _kinds(df, v, root)
    t = _typed(v, root)
    ts = epoch_to_ts(t["creation_date"])
    reason = _reason([
        ("bad_type", _wrong_type()),
        ("null_id", F.coalesce(F.col("_k_question_id"), F.lit("VOID")) == "VOID"),
        ("null_date", F.coalesce(F.col("_k_creation_date"), F.lit("VOID")) == "VOID"),
        ("null_tags", F.col("_k_tags") == "VOID"),
        ("null_tag", F.coalesce(F.exists(t["tags"], lambda x: x.isNull()), F.lit(False))),
        ("bad_date", ~epoch_in_range(t["creation_date"])),
        ("out_of_range", (ts < start_of(start)) | (ts > start_of(end))),
    ])
    d = d.withColumn("reject_reason", reason)

    def default(key: str, value: Column, fill: Column) -> Column:
        return F.when(F.col(f"_k_{key}").isNull(), fill).otherwise(value)

    core = {
        "id": t["question_id"],
        "title": t["title"],
        "creation_date": ts,
        "tags": default("tags", join_tags(t["tags"]), F.lit("")),
        "score": default("score", t["score"], F.lit(0).cast("bigint")),
        "answer_count": default("answer_count", t["answer_count"], F.lit(0).cast("bigint")),
    }
    return _finish(d, core, keep)


def validate_messages_strict(messages: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """Judge every message of the log by the strict rule, one row per input row.

    Keeps ``message_id, delivery_attempt, received_at`` and any ``extra`` input
    columns (the raw ``value`` for quarantine, ``publish_time`` for lag reports).
    """
    d = messages.withColumn("_v", J.parse("value"))
    return strict_rule(d, "_v", ["message_id", "delivery_attempt", "received_at", *extra], root=J.DOC)


def split_rejects(judged: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Accepted rows and rejected rows, as two complementary filters."""
    return judged.where(F.col("reject_reason").isNull()), judged.where(F.col("reject_reason").isNotNull())


def first_per_id(rows: DataFrame, order_by: Sequence[str], carry: Sequence[str] = ()) -> DataFrame:
    """The first row of each ``id`` by ``order_by`` (ties broken by the remaining columns).

    Written as ``min(struct(order..., payload...))`` per id: a hash aggregate with
    a map-side partial step, so an id repeated a million times is reduced before
    the shuffle and no task has to sort one huge group.
    """
    payload = [c for c in list(CORE_COLUMNS) + list(carry) if c != "id" and c not in order_by]
    s = F.struct(*[F.col(c) for c in list(order_by) + payload])
    first = rows.groupBy("id").agg(F.min(s).alias("_first"))
    cols = ["id"] + [c for c in list(CORE_COLUMNS) + list(carry) + list(order_by) if c != "id"]
    seen = []
    for c in cols:
        if c not in seen:
            seen.append(c)
    return first.select(F.col("id"), *[F.col(f"_first.{c}").alias(c) for c in seen if c != "id"])
