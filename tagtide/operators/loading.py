"""Insert-if-absent loading on the question id, and what one load would do."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagtide.functions.time import day
from tagtide.operators.validation import first_per_id


def new_rows(batch: DataFrame, existing: DataFrame) -> DataFrame:
    """Rows of ``batch`` whose id is not stored yet (``ON CONFLICT (id) DO NOTHING``)."""
    return batch.join(existing.select("id"), "id", "left_anti")


def first_new_versions(accepted: DataFrame, existing: DataFrame, order_by: list[str],
                       carry: tuple[str, ...] = ()) -> DataFrame:
    """The first version of each accepted id that ``existing`` does not hold yet."""
    return new_rows(first_per_id(accepted, order_by, carry), existing)


def load_report(judged: DataFrame, existing: DataFrame) -> DataFrame:
    """What one load would do: received, accepted, rejected, inserted and duplicates.

    ``received = inserted + duplicates + rejected``; inserted counts distinct new
    ids, so redeliveries land in duplicates.
    """
    counts = judged.agg(F.count(F.lit(1)).alias("received"),
                        F.count_if(F.col("reject_reason").isNotNull()).alias("rejected"))
    ids = judged.where(F.col("reject_reason").isNull()).select("id").distinct()
    inserted = new_rows(ids, existing).agg(F.count(F.lit(1))).scalar()
    r = counts.select("received", "rejected", inserted.alias("inserted"))
    return r.select("received", (F.col("received") - F.col("rejected")).alias("accepted"), "rejected",
                    "inserted", (F.col("received") - F.col("rejected") - F.col("inserted")).alias("duplicates"))


def days_to_reexport(added: DataFrame, lake: DataFrame) -> DataFrame:
    """UTC creation days of rows a load adds, and whether the lake already holds that day."""
    a = added.groupBy(day("creation_date").alias("day")).agg(F.count(F.lit(1)).alias("new_rows"))
    lake_days = (lake.where(F.col("creation_date").isNotNull()).select(day("creation_date").alias("day"))
                 .distinct().withColumn("_in", F.lit(True)))
    return a.join(lake_days, "day", "left").select("day", "new_rows",
                                                   F.coalesce(F.col("_in"), F.lit(False)).alias("in_lake"))
