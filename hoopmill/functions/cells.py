"""Cast string cells from API responses to typed values. Invalid values become null."""

from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array_contains, substring, transform, when

# The statistics API's string encodings of non-finite numbers, which JSON cannot represent.
NON_FINITE = ("NaN", "Infinity", "-Infinity")

# Each failed cast incurs the cost of an exception, so match against these patterns before casting.
_NUMBER_PATTERN = r"^[+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?\z"
_ISO_DATE_PATTERN = r"^(?!0000)\d{4}-\d\d-\d\d"


def as_decimal(cell: Column, data_type: str) -> Column:
    """Cast to a decimal, rounding half away from zero to the scale of ``data_type``."""
    # Guard against extreme exponents: the cast would fully expand 1e999999999 or 1e-999999999.
    magnitude = F.abs(cell.try_cast("double"))
    sanitized = (
        when(~cell.ilike("%e%"), cell)
        .when(magnitude == 0, "0")
        .when(magnitude < float("inf"), cell)
    )
    return when(cell.rlike(_NUMBER_PATTERN), sanitized.try_cast(data_type))


def as_whole(cell: Column, data_type: str = "bigint") -> Column:
    """Cast to an integer by truncation: ``110``, ``110.0`` and ``110.9`` all return 110."""
    return as_decimal(cell, "decimal(38,18)").try_cast(data_type)


def as_double(cell: Column) -> Column:
    """Cast to a finite double."""
    return finite(when(cell.rlike(_NUMBER_PATTERN), cell.try_cast("double")))


def as_date(cell: Column) -> Column:
    """Parse the date from an ISO date or timestamp string."""
    return when(cell.rlike(_ISO_DATE_PATTERN), substring(cell, 1, 10).try_cast("date"))


def as_type(cell: Column, data_type: str) -> Column:
    """Cast the cell using the conversion rule for ``data_type``."""
    if data_type == "string":
        return cell
    if data_type in ("int", "bigint"):
        return as_whole(cell, data_type)
    if data_type.startswith("decimal"):
        return as_decimal(cell, data_type)
    if data_type == "date":
        return as_date(cell)
    raise ValueError(f"cells cannot be read as {data_type}")


def finite(number: Column) -> Column:
    """Return the double unchanged, or null if it is NaN or infinite."""
    return when(F.abs(number) < float("inf"), number)


def is_non_finite(cell: Column) -> Column:
    """Return whether the cell is a NaN or infinity literal."""
    return cell.isin(*NON_FINITE)


def scrub(cells: Column) -> Column:
    """Replace NaN and infinity literals in an array of cells with null.

    Few rows contain them, and checking first is much cheaper than rebuilding every array.
    """
    has_non_finite = reduce(
        or_, [array_contains(cells, literal) for literal in NON_FINITE]
    )
    cleaned = transform(cells, lambda cell: when(~is_non_finite(cell), cell))
    return when(has_non_finite, cleaned).otherwise(cells)
