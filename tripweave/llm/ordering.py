"""Number the rows of a large table in order, without one task that sees them all."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tripweave.llm.common import stored

# An id holds the task in its upper bits and the place within the task in its lower 33.
TASK = 1 << 33


def numbered(rows: DataFrame, *order: str) -> DataFrame:
    """``rows`` with ``number``, their place from 0 by the ``order`` columns (nulls first; ties in any order).

    A distributed sort deals the rows out; each task's share then starts where the shares before it end. Only one row a
    task goes through a single task.
    """
    placed = stored(rows.orderBy(*[F.col(c).asc_nulls_first() for c in order]).withColumn("number", F.monotonically_increasing_id()), "numbered")
    task = F.floor(F.col("number") / TASK)
    shares = placed.groupBy(task.alias("task")).agg(F.count("*").alias("n"))
    before = F.coalesce(F.sum("n").over(Window.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    starts = F.broadcast(shares.select("task", before.alias("start")))
    return placed.join(starts, task == starts["task"]).select(*[placed[c] for c in rows.columns], (starts["start"] + placed["number"] % TASK).alias("number"))
