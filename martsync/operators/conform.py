"""Convert source rows to the target schema's types and reject rows that it cannot store."""

from __future__ import annotations

import operator
from collections.abc import Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martsync.functions.coerce import Conversion, build_conversion, is_number
from martsync.functions.times import timestamp_literal, truncate_to_seconds
from martsync.schema import SALES, TEXT, TIME, TableSpec

BAD_COLUMNS = "bad_columns"


class Conformer:
    """Type conversions from an input schema to a target schema.

    Input columns that the target lacks pass through, and target columns that the input lacks
    are skipped, so the same code handles full snapshots, key lists and the account directory.
    """

    def __init__(
        self,
        df: DataFrame,
        spec: TableSpec = SALES,
        columns: Sequence[str] | None = None,
    ) -> None:
        selected_columns = spec.content.names if columns is None else columns
        self.conversions: dict[str, Conversion] = {
            field.name: build_conversion(field, spec.content[field.name].dataType)
            for field in df.schema
            if field.name in selected_columns
        }
        self._checks = {
            name: self.conversions[name].invalid
            for name in sorted(self.conversions)
            if self.conversions[name].invalid is not None
        }
        self.unstorable: Column = reduce(
            operator.or_, self._checks.values(), F.lit(False)
        )

    def convert(self, df: DataFrame) -> DataFrame:
        return df.withColumns(
            {name: conversion.value for name, conversion in self.conversions.items()}
        )

    def accepted(self, df: DataFrame) -> DataFrame:
        return self.convert(df.filter(~self.unstorable))

    def rejected(self, df: DataFrame) -> DataFrame:
        invalid_columns = F.concat_ws(
            ",",
            *(F.when(is_invalid, name) for name, is_invalid in self._checks.items()),
        )
        return df.filter(self.unstorable).withColumn(BAD_COLUMNS, invalid_columns)


def conform(
    df: DataFrame, columns: Sequence[str] | None = None, spec: TableSpec = SALES
) -> DataFrame:
    """Convert ``columns`` (default: all) to the target types without rejecting any rows.

    Null strings become ``''``, and null or unparseable numbers become 0. Strings holding an id, flag
    or timestamp that the target cannot store become null; typed ids and flags keep their value.
    """
    return Conformer(df, spec, columns).convert(df)


def accepted_rows(df: DataFrame, spec: TableSpec = SALES) -> DataFrame:
    """Return the valid rows, converted to the target types. No target column is null afterwards."""
    return Conformer(df, spec).accepted(df)


def rejected_rows(df: DataFrame, spec: TableSpec = SALES) -> DataFrame:
    """Return the invalid rows unchanged, with ``bad_columns`` listing the columns that failed validation."""
    return Conformer(df, spec).rejected(df)


def with_load_time(
    df: DataFrame, load_time: datetime | Column, spec: TableSpec = SALES
) -> DataFrame:
    """Project conformed rows to the stored schema: the target's columns in order, then the load time."""
    if isinstance(load_time, datetime):
        loaded_at = timestamp_literal(load_time.replace(microsecond=0))
    else:
        loaded_at = truncate_to_seconds(load_time)
    return df.withColumn(spec.stamp_column, loaded_at).to(spec.stored)


def count_conversion_outcomes(raw_df: DataFrame, spec: TableSpec = SALES) -> DataFrame:
    """Count the valid, null, unparseable and invalid values per converted column of a text extract.

    Unparseable values (``junk_rows``) are non-numeric strings that are silently coerced to 0;
    invalid values cause their row to be rejected. All columns are counted in one scan.
    """
    always_false = F.lit(False)
    counts = []
    for name, conversion in Conformer(raw_df, spec).conversions.items():
        target_type = spec.content[name].dataType
        if target_type == TEXT:
            continue
        is_null = F.isnull(name)
        is_unparseable = always_false if target_type == TIME else ~is_number(name)
        is_invalid = (
            always_false
            if conversion.invalid is None
            else conversion.invalid & ~is_null
        )
        counts.append(
            F.struct(
                F.lit(name).alias("column_name"),
                F.count_if(is_null).alias("null_rows"),
                F.count_if(is_unparseable).alias("junk_rows"),
                F.count_if(is_invalid).alias("invalid_rows"),
            )
        )
    return (
        raw_df.agg(F.count("*").alias("row_count"), F.array(*counts).alias("counts"))
        .select("row_count", F.inline("counts"))
        .selectExpr(
            "column_name",
            "row_count - null_rows - junk_rows - invalid_rows AS valid_rows",
            "null_rows",
            "junk_rows",
            "invalid_rows",
        )
    )
