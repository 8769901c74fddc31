"""Looking back along a series without gathering a whole series in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _before(rows: DataFrame, keys, part: str, order, values: dict[str, Column], total, combine) -> DataFrame:
    """Add, for each row, a total of ``values`` over the rows of its keys before it.

    ``part`` cuts each series into stretches that follow each other in the same
    order, such as hours. Only the rows of one stretch are sorted together;
    what earlier stretches hold comes from one row for each of them. Both steps
    use the same partitioning. ``order`` is distinct within a series.

    The keys must not be NULL. A struct of nullable columns is a key that never is.
    """
    keys, order = list(keys), [order] if isinstance(order, str) else list(order)
    inside = Window.partitionBy(*keys, part).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    earlier = Window.partitionBy(*keys).orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    carried = rows.groupBy(*keys, part).agg(*(total(v).alias(f"__own_{a}") for a, v in values.items())) \
        .select(*keys, part, *(total(F.col(f"__own_{a}")).over(earlier).alias(f"__carried_{a}") for a in values))
    return rows.withColumns({f"__inside_{a}": total(v).over(inside) for a, v in values.items()}) \
        .join(carried, [*keys, part], "left") \
        .select(*rows.columns, *(combine(F.col(f"__inside_{a}"), F.col(f"__carried_{a}")).alias(a) for a in values))


def with_max_before(rows: DataFrame, keys, part: str, order, value: Column, alias: str) -> DataFrame:
    """Add the greatest ``value`` among all rows of the same keys that come
    before a row in ``order`` (NULL if there is none). See :func:`_before`."""
    return _before(rows, keys, part, order, {alias: value}, F.max, F.greatest)


def with_sums_before(rows: DataFrame, keys, part: str, order, values: dict[str, Column]) -> DataFrame:
    """Add the sum of each of ``values`` over all rows of the same keys that come
    before a row in ``order`` (0 if there is none). See :func:`_before`."""
    def add(inside: Column, carried: Column) -> Column:
        return F.coalesce(inside, F.lit(0)) + F.coalesce(carried, F.lit(0))
    return _before(rows, keys, part, order, values, F.sum, add)
