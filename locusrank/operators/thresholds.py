"""Per-locus mean and outlier thresholds in fixed-point form, for exact comparison with scores.

Floating-point comparisons fail in common cases: the mean of three scores of 0.1 evaluates to more than 0.1,
and the highest of three evenly spaced scores lies exactly on mean + SD. Scores are therefore converted to
fixed-point integers (scaled by 1e9), and each threshold is rounded to an adjacent integer using integer arithmetic.
Thresholds are computed once per locus, so each candidate needs only simple comparisons.

No intermediate value grows faster than the locus size times a squared score, so scores between 0 and 1 are supported
in loci of any size, and scores of a billion in small loci. Overflowing Spark's 38-digit precision raises an error.
"""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, format_string, raise_error, when

DECIMALS = 9

# A locus has m scores. Centred on the floor of their mean, they have sum r and sum of squares s.
# With k^2 = a / b, a value y at or above the mean exceeds mean + k * SD if
#     b (m - 1) (y - r/m)^2 > a (s - r^2/m).
# Expanding this gives the comparison below. If the leading term overflows, it dominates, so its sign is used.
_LEADING_TERM_SQL = "(b * y * ((m - 1) * y - 2 * r) - a * s)"
_EXCEEDS_BOUND_SQL = f"""
    y > 0 AND coalesce(try_multiply({_LEADING_TERM_SQL}, m * m) > r * (b * r - m * (2 * b * y + (a + b) * r)), {_LEADING_TERM_SQL} > 0)
"""
# A floating-point estimate brackets the largest value within the bound between `low` and `high`. These are usually
# equal; otherwise a binary search with the comparison above finds the exact value.
_LAST_WITHIN_BOUND_SQL = f"""
    if(high > low,
       aggregate(
           sequence(int(log2(high - low)) + 1, 0, -1),
           CAST(low AS DECIMAL(19, 0)),
           (found, bit) -> transform(
               array(CAST(found + shiftleft(1L, bit) AS DECIMAL(19, 0))), y -> if({_EXCEEDS_BOUND_SQL}, found, y))[0],
           found -> bigint(found)),
       low)
"""


def to_fixed_point(score_col: str) -> Column:
    """Round the score to ``DECIMALS`` places (half away from zero) and scale it to a long. Raises on overflow."""
    value = col(score_col)
    scaled = (value.try_cast(f"decimal(19, {DECIMALS})") * 10**DECIMALS).try_cast(
        "long"
    )
    error_message = format_string(
        "the score %s is too large to be compared exactly", value
    )
    return coalesce(scaled, when(value.isNotNull(), raise_error(error_message)))


def score_thresholds(
    candidates: DataFrame,
    keys: Sequence[str],
    score_col: str,
    multipliers: Sequence[float],
) -> DataFrame:
    """Return one row per group and ``sd_multiplier``, with the ``group_size`` and three fixed-point thresholds.

    A score converted by :func:`to_fixed_point` is at or above the mean if it is at least ``mean_ceiling``, above the
    mean if it exceeds ``mean_floor``, and an outlier if it also exceeds ``outlier_floor``.
    """
    k_squared = [Fraction(k).limit_denominator(10_000) ** 2 for k in multipliers]
    ratios_sql = ", ".join(
        f"({float(k)}D, {sq.numerator}L, {sq.denominator}L)"
        for k, sq in zip(multipliers, k_squared)
    )
    error_sql = f"concat('the scores of ', to_json(struct({', '.join(keys)})), ' are too large to be compared exactly')"
    aggregates = {
        "group_size": "count(*)",
        "m": "CAST(greatest(count(x), 1) AS DECIMAL(18, 0))",
        "total": "sum(CAST(x AS DECIMAL(28, 0)))",
        "squares": "try_sum(CAST(x AS DECIMAL(19, 0)) * CAST(x AS DECIMAL(19, 0)))",
    }
    derived_columns = {
        "r": "CAST(pmod(total, m) AS DECIMAL(18, 0))",
        "base": "(total - r) DIV m",
        "centred": "squares - try_multiply(base, total + r)",
        "s": f"if(total IS NULL OR double(centred) * greatest(a, b) < 1e37, centred, raise_error({error_sql}))",
        "estimate": "double(r) / double(m) + sqrt(try_divide(a / b * (double(s) - double(r) * r / m), double(m) - 1))",
        "low": "floor(estimate * (1 - 1e-14) - 1e-6)",
        "high": "floor(estimate * (1 + 1e-14) + 1e-6)",
    }
    return (
        candidates.select(*keys, to_fixed_point(score_col).alias("x"))
        .groupBy(*keys)
        .agg(*(F.expr(f"{expr} AS {name}") for name, expr in aggregates.items()))
        .selectExpr("*", f"inline(array({ratios_sql})) AS (sd_multiplier, a, b)")
        .selectExpr(
            "*", *(f"{expr} AS {name}" for name, expr in derived_columns.items())
        )
        .selectExpr(
            *keys,
            "sd_multiplier",
            "group_size",
            "base AS mean_floor",
            "base + int(r > 0) AS mean_ceiling",
            f"base + {_LAST_WITHIN_BOUND_SQL} AS outlier_floor",
        )
    )
