"""Column and table helpers shared by the operators.

All helpers compose built-in Spark expressions, so plans stay inside
whole-stage code generation and need no Python at run time.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Money is summed as an exact decimal and only then turned into a double, so
# totals do not depend on the order in which partitions are combined.
MONEY_DECIMAL = "decimal(22,4)"

NUMERIC_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)


def as_col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def date_value(d) -> Column:
    """A snapshot date (date, ISO text or column) as a date column."""
    if isinstance(d, Column):
        return d
    if isinstance(d, str):
        d = _dt.date.fromisoformat(d)
    return F.lit(d)


def normalize_enum(c, allowed: Iterable[str], default, lower: bool = False) -> Column:
    """Keep allowed values (optionally lower-cased first); everything else, NULL included, gets ``default``.

    No trimming: ' gold' is not 'gold'.
    """
    v = F.lower(as_col(c)) if lower else as_col(c)
    default_col = default if isinstance(default, Column) else F.lit(default)
    return F.when(v.isin(list(allowed)), v).otherwise(default_col)


def tier(c, thresholds: Sequence[tuple[float, str]], default: str, strict: bool = False) -> Column:
    """First threshold the value reaches gives the label; NULL gets ``default``.

    ``thresholds`` is ordered from the highest bound down; ``strict`` uses ``>``.
    """
    v = as_col(c)
    out = None
    for bound, label in thresholds:
        cond = (v > bound) if strict else (v >= bound)
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    return out.otherwise(F.lit(default))


def ordinal_encode(c, mapping: Mapping[str, int], default: int = -1) -> Column:
    """Fixed category -> integer code; unlisted values and NULL get ``default``."""
    v = as_col(c)
    out = None
    for key, code in mapping.items():
        out = F.when(v == key, F.lit(code)) if out is None else out.when(v == key, F.lit(code))
    return out.otherwise(F.lit(default)).cast("int")


def safe_ratio(num, den, default=0.0) -> Column:
    """``num / den`` when ``den > 0``, else ``default`` (a number or NULL)."""
    n, d = as_col(num), as_col(den)
    fallback = default if isinstance(default, Column) else F.lit(default)
    return F.when(d > 0, F.try_divide(n.cast("double"), d.cast("double"))).otherwise(fallback.cast("double"))


def clip(c, lo=None, hi=None) -> Column:
    """Clamp into [lo, hi]; NULL stays NULL."""
    v = as_col(c)
    out = v
    if lo is not None:
        out = F.when(v < lo, F.lit(lo)).otherwise(out)
    if hi is not None:
        out = F.when(v > hi, F.lit(hi)).otherwise(out)
    return out


def money_sum(c) -> Column:
    """Order-independent sum of a money column, as double; NULL when all inputs are NULL."""
    return F.sum(as_col(c).cast(MONEY_DECIMAL)).cast("double")


def money_avg(c) -> Column:
    """Mean of a money column from its exact sum; NULL when no input is present."""
    v = as_col(c)
    return F.try_divide(F.sum(v.cast(MONEY_DECIMAL)).cast("double"), F.count(v).cast("double"))


def count_true(c) -> Column:
    """Number of rows where the boolean is true (0 if none)."""
    return F.count_if(as_col(c))


def sum_true_or_null(c) -> Column:
    """Number of true flags; NULL when every flag in the group is NULL."""
    return F.sum(as_col(c).cast("int")).cast("long")


def fill_zero(df: DataFrame, subset: Sequence[str] | None = None) -> DataFrame:
    """Replace NULL and NaN with 0 in numeric columns only."""
    numeric = [f.name for f in df.schema.fields if isinstance(f.dataType, NUMERIC_TYPES)]
    if subset is not None:
        numeric = [c for c in numeric if c in subset]
    return df.fillna(0, subset=numeric) if numeric else df


def split_items(c, sep: str = "|") -> Column:
    """A delimited list as an array; empty items and repeats are kept."""
    import re

    return F.split(as_col(c), re.escape(sep), -1)


def latest_per_key(df: DataFrame, key: str, order_by: Column) -> DataFrame:
    """Keep one row per ``key``: greatest ``order_by`` (NULL lowest), ties broken by
    the remaining columns compared in column order (NULL lowest).

    Runs as ``row_number() == 1`` over the key.  Spark plans this with a
    partial group limit before the shuffle, so a key holding a large share of
    the rows reaches the reducer as at most one row per input partition.
    """
    others = [c for c in df.columns if c != key]
    w = Window.partitionBy(key).orderBy(order_by.desc_nulls_last(), *[F.col(c).desc_nulls_last() for c in others])
    return df.withColumn("__rank", F.row_number().over(w)).where(F.col("__rank") == 1).drop("__rank")


def money_stddev(c) -> Column:
    """Sample standard deviation of a money column; NULL for fewer than two values.

    Built from exact integer-cent moments (count, sum, sum of squares as
    decimals), so the result does not depend on how partitions are combined.
    """
    cents = (as_col(c).cast("decimal(20,2)") * 100).cast("decimal(38,0)")
    n = F.count(cents).cast("decimal(38,0)")
    s = F.sum(cents).cast("decimal(38,0)")
    ss = F.sum(cents * cents).cast("decimal(38,0)")
    num = (n * ss - s * s).cast("double")
    den = (n * (n - F.lit(1))).cast("double")
    return F.when(n > 1, F.sqrt(num / den) / 100.0)


def mean_half_up(c, places: int = 2, scale: int = 2) -> Column:
    """Mean rounded half up to ``places``, exact for inputs with at most ``scale`` decimals.

    Sums whole units of 10^-scale as integers and rounds the quotient with
    integer arithmetic, so exact ties (x.xx5) always round up and the result
    does not depend on summation order.
    """
    units = F.round(as_col(c) * float(10 ** scale)).cast("long")
    s = F.sum(units)
    d = F.count(units) * F.lit(10 ** (scale - places))

    def quotient(x: Column, y: Column) -> Column:
        # Exact integer quotient of non-negative x by positive y.
        return ((x - F.pmod(x, y)) / y).cast("long")

    q = F.when(s >= 0, quotient(2 * s + d, 2 * d)).otherwise(-quotient(-2 * s + d, 2 * d))
    return F.when(d > 0, q / float(10 ** places))
