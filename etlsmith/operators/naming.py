"""Account names that no two rows share."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from etlsmith.session import settled


def unique_names(rows: DataFrame, base: str, order: Sequence[str], realm: str, name: str = "principal") -> DataFrame:
    """``rows`` with ``name``, made from the name in column ``base``, and ``sharing``, the rows with that base.

    The first row of each base by ``order``, which must tell all rows apart, keeps the base.
    The others get a number before ``realm``.  Bases that differ only in their last digits
    share one count, and there the numbers are longer than those digits, so ``ann`` with a
    number never becomes ``ann1`` or one of its numbered names.  Rows without a base have
    neither column.

    Names depend only on the rows, not on how they are stored.  Rows are numbered by ranges
    of the order: within each range first, then by adding the sizes of the ranges before,
    so a base may hold any share of the rows.
    """
    stem = F.substring(base, F.lit(1), F.char_length(base) - len(realm))
    named = rows.where(F.col(base).isNotNull()).withColumn("_root", F.regexp_replace(stem, r"[0-9]+\z", ""))
    ranges = settled(named.repartitionByRange("_root", base, *order).withColumn("_range", F.spark_partition_id()), "ranges")

    root, same = Window.partitionBy("_root"), Window.partitionBy(base)
    before = root.orderBy(base, "_range").rowsBetween(Window.unboundedPreceding, -1)
    digits = F.char_length(base) - len(realm) - F.char_length("_root")
    sizes = (
        ranges.groupBy("_root", base, "_range").agg(F.count("*").alias("_rows"))
        .withColumn("_before", F.coalesce(F.sum("_rows").over(before), F.lit(0)))
        .withColumn("_digits", F.max(digits).over(root))
        .withColumn("_all", F.sum("_rows").over(root))
        .withColumn("sharing", F.sum("_rows").over(same))
        .withColumn("_first", F.min("_range").over(same))
        .drop("_root", "_rows")
    )
    place = F.row_number().over(Window.partitionBy(base, "_range").orderBy(*order))
    numbered = ranges.withColumn("_place", place).join(sizes, [base, "_range"])
    number = (F.col("_before") + F.col("_place") - 1).cast("string")
    width = F.greatest(F.col("_digits") + 1, F.char_length(F.col("_all").cast("string")))
    number = F.when(F.col("_digits") == 0, number).otherwise(F.lpad(number, width, F.lit("0")))
    kept = (F.col("_place") == 1) & (F.col("_range") == F.col("_first"))
    unique = F.when(kept, F.col(base)).otherwise(F.concat(stem, number, F.lit(realm)))
    result = numbered.select(*(F.col(c) for c in rows.columns), "sharing", unique.alias(name))
    nameless = rows.where(F.col(base).isNull()).withColumns({"sharing": F.lit(None).cast("long"), name: F.lit(None).cast("string")})
    return result.union(nameless)
