"""The three rounding modes used for published metrics. They differ only at or near a tie:

    ========  ===============  ============  ============
    fraction  ratio_half_away  round_binary  round_scaled
    ========  ===============  ============  ============
    1/16      0.063            0.062         0.062
    1/80      0.013            0.013         0.012
    3/80      0.038            0.037         0.038
    ========  ===============  ============  ============

Spark's ``round`` and ``bround`` use a double's string representation and match neither of the last
two. All functions here use plain double arithmetic, so they stay within whole-stage codegen.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, rint, signum, try_divide, when


def ratio_half_away(numerator: Column, denominator: Column, places: int) -> Column:
    """Round the exact ratio of two integers half away from zero; null for a zero denominator."""
    scale = 10.0**places
    scaled = try_divide(numerator * scale, denominator)
    return (scaled + signum(scaled) * 0.5).cast("bigint") / scale


def round_binary(value: Column, places: int) -> Column:
    """Round a double half to even using its exact binary value, like Python's ``round``.

    Scaling can turn a near tie into an apparent one. The multiplication's rounding error is
    recovered by splitting the value into high and low parts whose products are exact (Dekker,
    1971), and its sign breaks the tie.
    """
    scale = 10.0**places
    scaled = value * scale
    high = value.cast("float").cast("double")
    error = (high * scale - scaled) + (value - high) * scale
    tie_adjustment = when(
        F.abs(scaled - rint(scaled)) == 0.5, signum(error) * 0.25
    ).otherwise(0.0)
    return rint(scaled + tie_adjustment) / scale


def round_scaled(value: Column, places: int) -> Column:
    """Scale, round half to even and scale back, as NumPy and pandas do."""
    scale = 10.0**places
    return rint(value * scale) / scale


def share(part: Column, whole: Column) -> Column:
    """Round ``part / whole`` to 3 decimals with :func:`round_binary`; null if ``whole`` is zero."""
    return round_binary(try_divide(part, whole), 3)


def percent(fraction: Column) -> Column:
    """Convert a fraction to a percentage with one decimal place."""
    return round_scaled(fraction.cast("double") * 100, 1)


def whole_percent(fraction: Column) -> Column:
    """Convert a fraction to an integer percentage, rounding half to even."""
    return rint(fraction * 100).cast("int")


def scale_to_range(value: Column, low: Column, high: Column) -> Column:
    """Min-max scale the value so ``low`` maps to 0 and ``high`` to 100, without clamping."""
    return rint((value - low) / (high - low) * 100).cast("bigint")


def exact_mean(column: str, places: int) -> Column:
    """Aggregate the mean of decimals with scale ``places``, rounded half to even at that scale.

    Values are summed as scaled integers, so the result does not depend on row order.
    """
    scale = 10**places
    return rint(avg((col(column) * scale).cast("bigint"))) / scale
