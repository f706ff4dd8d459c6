"""Numeric parsing and exact, order-independent aggregation.

Sums and means of doubles depend on the order rows are added in, so a result
could change with partitioning.  Measures usually carry at most six decimals.
Groups where all do are summed as whole millionths in 64-bit integers, which is
exact, fast and stays in generated code; others are summed as doubles.  Rounding
to four decimals then works on the exact rational ``sum / n`` with halves going
away from zero.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltaic.functions.text import strip_ws

# A plain decimal number: optional sign, digits with at most one point before,
# among or after them, optional exponent.
PLAIN_NUMBER = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"

SCALE = 1_000_000  # measures are summed in millionths


def parse_plain_number(c: Column) -> Column:
    """Trimmed text to a finite double; anything else (NaN, inf, '1,234', '?') to null."""
    t = strip_ws(c)
    v = F.when(t.rlike(PLAIN_NUMBER), t.try_cast("double"))
    return F.when(is_finite(v), v)


def is_finite(c: Column) -> Column:
    """True for a number that is neither null, NaN nor infinite."""
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))


FIXED_LIMIT = 1e12  # larger magnitudes are summed as doubles instead


def fixed(c: Column) -> Column:
    """A finite double below 10^12 in magnitude as whole millionths (bigint), else null."""
    return F.when(is_finite(c) & (F.abs(c) < F.lit(FIXED_LIMIT)), F.round(c * F.lit(float(SCALE))).cast("long"))


def exact_sum(c: Column) -> Column:
    """Aggregate: the sum of :func:`fixed` values; null if it would overflow 64 bits."""
    return F.try_sum(fixed(c))


def any_not_finite(c: Column) -> Column:
    """Aggregate: true when some non-null value of the group cannot be summed exactly.

    That is a NaN, an infinity, a magnitude of 10^12 or more, or a value with
    more than six decimals; such groups fall back to plain double arithmetic,
    which keeps all digits and propagates NaN as IEEE does.
    """
    exact = F.coalesce(from_fixed(fixed(c)) == c, F.lit(False))
    return F.coalesce(F.max(c.isNotNull() & ~exact), F.lit(False))


def from_fixed(total: Column) -> Column:
    """Whole millionths back to a double."""
    return total.cast("double") / F.lit(float(SCALE))


def half_up_ratio(total: Column, n: Column, digits: int = 4) -> Column:
    """``total / (n * 10**6)`` rounded to ``digits`` decimals, halves away from zero.

    ``total`` is an exact sum of millionths.  The rounding is done in integer
    arithmetic on decimals, so it is exact for any count.
    """
    step = SCALE // 10**digits  # millionths per unit of the last digit
    t = total.cast("decimal(38,0)")
    k = F.lit(2 * step).cast("decimal(38,0)") * n.cast("decimal(38,0)")
    num = F.lit(2).cast("decimal(38,0)") * F.abs(t) + F.lit(step).cast("decimal(38,0)") * n
    rounded = F.call_function("div", num, k) * F.signum(t).cast("long")
    return rounded.cast("double") / F.lit(float(10**digits))


def half_up(total: Column, digits: int = 4) -> Column:
    """An exact sum of millionths rounded to ``digits`` decimals, halves away from zero."""
    return half_up_ratio(total, F.lit(1), digits)


def with_plain_numbers(df: DataFrame, columns: dict[str, str], keep: list[str]) -> DataFrame:
    """``keep`` plus each ``columns`` target parsed from its source text.

    Same rule as :func:`parse_plain_number`, computed in three projections
    (trim, match-and-cast, finite check) so that each step runs once per
    value: Spark does not merge projections when that would repeat a costly
    expression, while inside one conditional expression it would evaluate it
    again at every reference.
    """
    trimmed = df.select(*keep, *[strip_ws(F.col(src)).alias(f"_t_{out}") for out, src in columns.items()])
    cast = trimmed.select(
        *keep,
        *[
            F.when(F.col(f"_t_{out}").rlike(PLAIN_NUMBER), F.col(f"_t_{out}").try_cast("double")).alias(f"_v_{out}")
            for out in columns
        ],
    )
    return cast.select(
        *keep, *[F.when(is_finite(F.col(f"_v_{out}")), F.col(f"_v_{out}")).alias(out) for out in columns]
    )
