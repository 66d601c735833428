"""Parse follower counts such as ``532``, ``1.5k`` and ``3M`` into numbers.

Each function takes the name of a string column.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lit,
    regexp_replace,
    replace,
    substring,
    when,
)

# Maps each unit suffix to the zeros it expands to.
UNIT_ZEROS = {"k": "000", "M": "000000"}

_UNITS = "".join(UNIT_ZEROS)
_COUNT_PATTERN = rf"^ *[0-9]+(\.[0-9]+)?[{_UNITS}]? *\z"
_SIGNED_DECIMAL_PATTERN = r"^\s*([+-]?)([0-9]*)(\.[0-9]*)?\z"


def exact_followers(column: str) -> Column:
    """Parse a follower count, rounding down. Return null if it is invalid or overflows a bigint.

    The unit is applied by shifting the decimal point in the string, so no precision is lost.
    """
    col_sql = f"`{column}`"
    cases = (
        f"WHEN contains({col_sql}, '{unit}') THEN {len(z)}"
        for unit, z in UNIT_ZEROS.items()
    )
    exponent = f"CASE {' '.join(cases)} ELSE 0 END"
    number = f"btrim({col_sql}, ' {_UNITS}')"
    integer_part = f"substring_index({number}, '.', 1)"
    fractional_part = (
        f"if(contains({col_sql}, '.'), substring_index({number}, '.', -1), '')"
    )
    digits = f"{integer_part} || rpad({fractional_part}, {exponent}, '0')"
    return expr(
        f"CASE WHEN {col_sql} RLIKE r'{_COUNT_PATTERN}' THEN try_cast({digits} AS bigint) END"
    )


def unit_suffix(column: str) -> Column:
    """Return the last character if it is ``k`` or ``M``, otherwise null."""
    last_char = substring(column, -1, 1)
    return when(last_char.isin(*UNIT_ZEROS), last_char)


def expand_unit(column: str) -> Column:
    """Replace every occurrence of the unit suffix with zeros. Return null if there is no suffix."""
    return coalesce(
        *(
            when(col(column).endswith(unit), replace(column, lit(unit), lit(zeros)))
            for unit, zeros in UNIT_ZEROS.items()
        )
    )


def legacy_followers(column: str) -> Column:
    """Parse a count with the legacy 32-bit rule, for tables that must match older loads.

    This takes the integer part of :func:`expand_unit` and is lossy: ``1.5k`` is 1, ``532`` is null.
    """
    expanded = expand_unit(column)
    # Prepend a zero so that values such as ".5000" have an integer part.
    integer_part = regexp_replace(expanded, _SIGNED_DECIMAL_PATTERN, r"$1\0$2")
    return when(expanded.rlike(_SIGNED_DECIMAL_PATTERN), integer_part.try_cast("int"))


FOLLOWER_RULES = {"exact": exact_followers, "legacy": legacy_followers}
