"""Keep an expensive per-row expression where it is placed in the plan, and compute it once."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def pinned(expr: Column) -> Column:
    """``expr``, evaluated once per row where it is projected.

    The optimizer would otherwise copy an aliased expression into every filter
    and projection that reads it, and push those filters below a preceding
    repartition: a JSON parse or a regex search would then run several times
    per row, and in the scan task rather than after the spread. Guarding the
    value with the task's partition id (always >= 0) marks it
    non-deterministic, so Spark keeps it in one projection.
    """
    return F.when(F.spark_partition_id() >= F.lit(0), expr)


def once(expr: Column, use: Callable[[Column], Column]) -> Column:
    """``use(expr)``, with ``expr`` computed once however often ``use`` reads it.

    Below a condition Spark computes an expression anew for each mention of it. A
    lambda's argument is a value.
    """
    return F.get(F.transform(F.array(expr), use), F.lit(0))
