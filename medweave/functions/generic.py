"""General-purpose expressions with no built-in PySpark equivalent."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def map_from_dict(entries: Mapping) -> Column:
    """Build a map column from a dictionary of literals or columns."""
    return F.create_map(*(F.lit(part) for entry in entries.items() for part in entry))


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Divide integers, truncating towards zero. Unlike ``/``, this is exact beyond double precision."""
    return F.call_function("div", dividend, F.lit(divisor))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once even if it is reused or referenced inside a lambda."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the inclusive prefix scan of an array, such as a running sum.

    ``combine`` must be associative. The stride doubles at each step, so the cost is O(n log n), compared
    with O(n^2) for appending to an array one element at a time.
    """

    def scan_step(acc: Column, step: Column) -> Column:
        stride = F.call_function("shiftleft", F.lit(1), step)
        return F.transform(
            acc,
            lambda value, index: F.when(index < stride, value).otherwise(
                combine(acc[index - stride], value)
            ),
        )

    def scan(array: Column) -> Column:
        return F.aggregate(
            F.sequence(F.lit(0), F.log2(F.size(array) + 1).cast("int")),
            array,
            scan_step,
        )

    return let(values, scan)
