"""Operator directory listings: numbering, counts, neighbours and contact groups.

The order is by ``opername`` ascending in code-point order (NULL last), then ``id``.
Positions come from ``with_global_index``; neighbours are found by one aggregation
keyed by position (each row sends its id or name to the rows one and two places
after or before it), so no step puts all operators in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.operators.ordering import with_global_index
from tallyspark.operators.sizing import bounded_broadcast


def operator_listing(operators: DataFrame) -> DataFrame:
    """``id, opername, row_in_letter, total_operators, letter_operators, next_operator_id,
    previous_operator_id, opername_two_back``.

    ``letter`` is the first character of the name as stored (case, accents and a leading
    space count; NULL names form one group).  Rows of one letter are contiguous in the
    order, so ``row_in_letter`` is the position minus the letter's first position.
    """
    base = operators.select("id", "opername", F.substring("opername", 1, 1).alias("_letter"))
    indexed, offsets = with_global_index(base, [F.col("opername").asc_nulls_last(), F.col("id").asc()], "_idx")
    letters = indexed.groupBy(F.col("_letter").alias("_l")).agg(
        F.min("_idx").alias("_first"), F.count(F.lit(1)).alias("letter_operators")
    )
    msgs = indexed.select(
        F.explode(
            F.array(
                F.struct((F.col("_idx") - 1).alias("_to"), F.col("id").alias("_next"),
                         F.lit(None).cast("bigint").alias("_prev"), F.lit(None).cast("string").alias("_two")),
                F.struct((F.col("_idx") + 1).alias("_to"), F.lit(None).cast("bigint").alias("_next"),
                         F.col("id").alias("_prev"), F.lit(None).cast("string").alias("_two")),
                F.struct((F.col("_idx") + 2).alias("_to"), F.lit(None).cast("bigint").alias("_next"),
                         F.lit(None).cast("bigint").alias("_prev"), F.col("opername").alias("_two")),
            )
        ).alias("m")
    ).select("m.*")
    neigh = msgs.groupBy("_to").agg(
        F.max("_next").alias("next_operator_id"),
        F.max("_prev").alias("previous_operator_id"),
        F.max("_two").alias("opername_two_back"),
    )
    out = (
        indexed.join(neigh, F.col("_idx") == F.col("_to"), "left")
        .join(bounded_broadcast(letters), F.col("_letter").eqNullSafe(F.col("_l")))
    ).withColumn("total_operators", F.lit(_row_count(offsets)).cast("bigint"))
    return out.select(
        "id",
        "opername",
        (F.col("_idx") - F.col("_first") + 1).cast("int").alias("row_in_letter"),
        "total_operators",
        "letter_operators",
        "next_operator_id",
        "previous_operator_id",
        "opername_two_back",
    )


def _row_count(offsets: DataFrame) -> int:
    """Total row count, summed from the per-partition counts (one row per partition)."""
    return offsets.agg(F.coalesce(F.sum("_n"), F.lit(0))).first()[0]


def operator_groups(operators: DataFrame, n: int = 3) -> DataFrame:
    """Split operators by descending id into ``n`` consecutive near-equal groups.

    With ``r`` rows, groups hold ``r // n`` or one more, larger groups first: the
    arithmetic of ``ntile`` applied to global positions.
    """
    if n < 1:
        raise ValueError("n must be at least 1")
    base = operators.select("id", "opername", "orgname", "tels")
    indexed, offsets = with_global_index(base, [F.col("id").desc()], "_idx")
    j = indexed.withColumn("_r", F.lit(_row_count(offsets)).cast("bigint"))
    q = F.floor(F.col("_r") / n)
    rem = F.col("_r") - q * n
    big = rem * (q + 1)
    group = F.when(
        F.col("_idx") < big, F.floor(F.col("_idx") / (q + 1)) + 1
    ).otherwise(rem + F.floor((F.col("_idx") - big) / F.greatest(q, F.lit(1))) + 1)
    return j.select("id", "opername", "orgname", "tels", group.cast("int").alias("group_no"))
