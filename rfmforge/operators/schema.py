"""Map source columns to the analysis roles and give each role its type.

A mapping is ``{source column: role}``.  Source names may be dotted to reach
struct fields.  Roles:

============== ========= ===================================
role           required  type
============== ========= ===================================
track_id       yes       string (customer or transaction id)
tranx_date     yes       timestamp without time zone
amount         yes       double (money on the row)
orders         no        double (quantity on the row)
product        no        string dimension
country        no        string dimension
customer_type  no        string dimension
organization   no        string dimension
============== ========= ===================================

Text sources for times and numbers are read strictly (see
:mod:`rfmforge.functions.text`), so bad values become NULL instead of
failing the job.  Values of the right type pass through untouched, which
keeps filters on them pushed down into the file scan.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rfmforge.functions.text import read_number, read_time

ROLES = ("track_id", "tranx_date", "amount", "orders", "product", "country", "customer_type", "organization")
REQUIRED_ROLES = ("track_id", "tranx_date", "amount")
DIMENSIONS = ("product", "country", "customer_type", "organization")
STRING_ROLES = ("track_id", "product", "country", "customer_type", "organization")
NUMBER_ROLES = ("amount", "orders")


def validate_mapping(mapping: Mapping[str, str]) -> None:
    """Raise ``ValueError`` for unknown, repeated or missing required roles."""
    roles = list(mapping.values())
    unknown = [r for r in roles if r not in ROLES]
    if unknown:
        raise ValueError(f"unknown role(s): {unknown}")
    repeated = sorted({r for r in roles if roles.count(r) > 1})
    if repeated:
        raise ValueError(f"role(s) mapped more than once: {repeated}")
    missing = [r for r in REQUIRED_ROLES if r not in roles]
    if missing:
        raise ValueError(f"required role(s) not mapped: {missing}")


def field_type(schema: T.StructType, path: str) -> T.DataType | None:
    """Type of a possibly dotted column path, or None when it does not exist."""
    current: T.DataType = schema
    for part in path.split("."):
        if not isinstance(current, T.StructType) or part not in current.fieldNames():
            return None
        current = current[part].dataType
    return current


def _typed(source: Column, dtype: T.DataType, role: str) -> Column:
    if role in STRING_ROLES:
        return source if isinstance(dtype, T.StringType) else source.cast("string")
    if role == "tranx_date":
        if isinstance(dtype, T.TimestampNTZType):
            return source
        if isinstance(dtype, T.StringType):
            return read_time(source)
        return source.try_cast("timestamp_ntz")
    # amount and orders
    if isinstance(dtype, T.DoubleType):
        return source
    if isinstance(dtype, T.StringType):
        return read_number(source)
    return source.try_cast("double")


def role_column(df: DataFrame, source: str, role: str) -> Column:
    """One source column typed for its role (without checking the rest of a mapping)."""
    dtype = field_type(df.schema, source)
    if dtype is None:
        raise ValueError(f"mapped column not in the input: {source}")
    return _typed(F.col(source), dtype, role).alias(role)


def normalize(df: DataFrame, mapping: Mapping[str, str], keep: tuple[str, ...] = ()) -> DataFrame:
    """Canonical transactions: one row per input row with the mapped roles, in role order.

    ``keep`` names extra source columns to carry through unchanged (for
    example an arrival time used to batch the rows).
    """
    validate_mapping(mapping)
    by_role = {role: src for src, role in mapping.items()}
    missing = [src for src in mapping if field_type(df.schema, src) is None]
    if missing:
        raise ValueError(f"mapped column(s) not in the input: {missing}")
    cols = []
    for role in ROLES:
        if role in by_role:
            src = by_role[role]
            dtype = field_type(df.schema, src)
            cols.append(_typed(F.col(src), dtype, role).alias(role))
    cols.extend(F.col(k) for k in keep)
    return df.select(*cols)


def mapped_dimensions(df: DataFrame) -> tuple[str, ...]:
    """The dimension roles present in canonical transactions, in role order."""
    return tuple(d for d in DIMENSIONS if d in df.columns)
