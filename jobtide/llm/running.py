"""Running totals over a global order, without a window over all rows.

Rows are filed in cells that follow the order; each cell sums its own rows,
and a small table with one row per cell carries what lies before it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def totals_before(rows: DataFrame, cell: list[str], order: list, sums: dict[str, Column],
                  group: list[str] = ()) -> DataFrame:
    """``rows`` with, for each name of ``sums``, the sum over all earlier rows.

    ``cell`` columns follow the order and together with it define it; totals
    restart in each ``group``, whose columns must be among ``cell``.  Every
    cell is one window partition, so cells must be small; their table, with
    one row per cell, is what a single task may hold.
    """
    group = list(group)
    inside = Window.partitionBy(*cell).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    before = Window.partitionBy(*group).orderBy(*[c for c in cell if c not in group]).rowsBetween(
        Window.unboundedPreceding, -1
    )
    cells = rows.groupBy(*cell).agg(*[F.sum(value).alias(f"_{name}") for name, value in sums.items()])
    offsets = cells.select(*[F.col(c).alias(f"_at_{c}") for c in cell],
                           *[F.coalesce(F.sum(f"_{name}").over(before), F.lit(0)).alias(f"_{name}") for name in sums])
    joined = rows.join(offsets, [F.col(c).eqNullSafe(F.col(f"_at_{c}")) for c in cell])
    return joined.select(
        *rows.columns,
        *[(F.col(f"_{name}") + F.coalesce(F.sum(value).over(inside), F.lit(0))).alias(name)
          for name, value in sums.items()],
    )
