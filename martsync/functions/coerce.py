"""Coerce typed or string source values to the target's types and apply defaults."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegralType,
    NumericType,
    StructField,
    TimestampNTZType,
    TimestampType,
)

from martsync.functions.times import DATE_PATTERN, TIME_PATTERN, truncate_to_seconds
from martsync.schema import FLAG, ID, MEASURE, TEXT, TIME, UNSIGNED_ID

# ASCII decimal or scientific notation. Spark's own cast is more lenient: it accepts "12d" and "NaN".
NUMBER_PATTERN = r"\A *[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)? *\z"
TIMESTAMP_PATTERN = rf"\A{DATE_PATTERN}(?:[ T]{TIME_PATTERN})?\z"

# Maximum value of each integer type in the target. The minimum is always 0.
MAX_VALUE_BY_TYPE = {FLAG: 255, ID: 2**63 - 1, UNSIGNED_ID: 2**64 - 1}


class Conversion(NamedTuple):
    """A column cast to the target type, with an optional condition that flags values the target cannot store."""

    value: Column
    invalid: Column | None = None


def build_conversion(field: StructField, target_type: DataType) -> Conversion:
    """Build the expressions that convert the source ``field`` to ``target_type``."""
    if target_type == TEXT:
        return Conversion(F.expr(f"coalesce({_cast_to_string_sql(field.name)}, '')"))
    if target_type == MEASURE:
        return _to_double(field)
    if target_type == TIME:
        return _to_timestamp(field)
    if target_type in MAX_VALUE_BY_TYPE:
        return _to_integer(field, target_type)
    raise TypeError(f"No conversion of {field.name} to {target_type.simpleString()}")


def is_number(col_name: str) -> Column:
    """Return whether a string column holds a number, or null for null input."""
    return F.col(col_name).rlike(NUMBER_PATTERN)


def _cast_to_string_sql(col_name: str) -> str:
    return f"cast(`{col_name}` AS string)"


def _to_double(field: StructField) -> Conversion:
    """Convert to the nearest double. Null, NaN and non-numeric values default to 0."""
    number_sql = f"cast(`{field.name}` AS double)"
    if isinstance(field.dataType, NumericType):
        return Conversion(F.expr(f"coalesce(nanvl({number_sql}, 0d), 0d)"))
    return Conversion(
        F.expr(
            f"if({_cast_to_string_sql(field.name)} RLIKE r'{NUMBER_PATTERN}', {number_sql}, 0d)"
        )
    )


def _to_timestamp(field: StructField) -> Conversion:
    """Convert to a timestamp in whole seconds. There is no default, so null and unparseable dates are invalid."""
    if isinstance(field.dataType, (TimestampNTZType, TimestampType, DateType)):
        timestamp = F.col(field.name)
        return Conversion(
            truncate_to_seconds(timestamp.cast("timestamp_ntz")), timestamp.isNull()
        )
    text_sql = _cast_to_string_sql(field.name)
    timestamp = F.expr(
        f"if({text_sql} RLIKE r'{TIMESTAMP_PATTERN}', try_cast(left({text_sql}, 19) AS timestamp_ntz), NULL)"
    )
    return Conversion(timestamp, timestamp.isNull())


def _to_integer(field: StructField, target_type: DataType) -> Conversion:
    """Convert to an integer. Null and non-numeric values become 0; fractional and out-of-range values are invalid."""
    sql_type = target_type.simpleString()
    max_value = MAX_VALUE_BY_TYPE[target_type]
    is_integral_decimal = (
        isinstance(field.dataType, DecimalType) and field.dataType.scale == 0
    )
    if is_integral_decimal or isinstance(field.dataType, (IntegralType, BooleanType)):
        number = (
            f"coalesce(`{field.name}`, 0)"
            if is_integral_decimal
            else f"coalesce(cast(`{field.name}` AS bigint), 0)"
        )
        return Conversion(
            F.expr(f"try_cast({number} AS {sql_type})"),
            F.expr(f"{number} NOT BETWEEN 0 AND {max_value}"),
        )

    # Wrap the rare slow path in a lambda to exclude it from Spark's codegen. Inlining it for every id
    # column generates a method too large for the JVM to compile, making all rows several times slower.
    text_sql = _cast_to_string_sql(field.name)
    number = F.expr(rf"""
        CASE
            WHEN {text_sql} IS NULL THEN cast(0 AS {sql_type})
            WHEN {text_sql} RLIKE r'\A\d{{1,{len(str(max_value)) - 1}}}\z' THEN try_cast({text_sql} AS {sql_type})
            ELSE try_cast(transform(array({text_sql}), text -> {_exact_integer_sql("text", max_value)})[0] AS {sql_type})
        END""")
    return Conversion(number, number.isNull())


def _exact_integer_sql(text_sql: str, max_value: int) -> str:
    """Build SQL that parses a numeric string in any notation, yielding null if it is fractional or out of range.

    Ids exceed the precision of a double, and any decimal type rounds away a small enough fraction. A number
    is an integer if and only if rounding leaves its significant digits unchanged.
    """
    significant_digits = f"btrim(regexp_replace({text_sql}, '[eE].*|[^0-9]', ''), '0')"
    rounded = f"try_cast({text_sql} AS decimal(20,0))"
    return f"""
        CASE
            WHEN {text_sql} NOT RLIKE r'{NUMBER_PATTERN}' OR {significant_digits} = '' THEN 0
            WHEN try_cast({text_sql} AS double) NOT BETWEEN 1 AND 1e20 THEN NULL
            WHEN btrim(cast({rounded} AS string), '0') = {significant_digits} AND {rounded} <= {max_value} THEN {rounded}
        END"""
