"""Spark SQL expression builders.

Builders take and return SQL strings, so they compose and work with ``selectExpr``, ``where`` and
``expr``. A full expression reaches the JVM in one Py4J call, whereas ``Column`` operators make
several calls per node; on 60-column tables that overhead dominates planning time.
"""

from stallwatch.functions.columns import (
    fields,
    literal,
    measures,
    number_array,
    over,
    stacked,
)
from stallwatch.functions.labels import first_match, label_of_least, lookup
from stallwatch.functions.numeric import (
    clip,
    finite_or_null,
    money_sum,
    tie_key,
    weighted_sum,
)
from stallwatch.functions.times import (
    SECONDS_PER_DAY,
    month_start,
    month_text,
    parse_timestamp,
    seconds_between,
)
from stallwatch.functions.vectors import difference, dot

__all__ = [
    "SECONDS_PER_DAY",
    "clip",
    "difference",
    "dot",
    "fields",
    "finite_or_null",
    "first_match",
    "label_of_least",
    "literal",
    "lookup",
    "measures",
    "money_sum",
    "month_start",
    "month_text",
    "number_array",
    "over",
    "parse_timestamp",
    "seconds_between",
    "stacked",
    "tie_key",
    "weighted_sum",
]
