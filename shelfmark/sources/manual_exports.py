"""Strict parsing of manually downloaded CSV extracts.

Spark's CSV reader silently repairs stray quotes, and an unclosed quote consumes the records that
follow it. Each record is therefore validated individually against the CSV grammar.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    explode,
    length,
    lit,
    regexp_extract_all,
    replace,
    substring,
    when,
)
from pyspark.sql.types import LongType, StructType

from shelfmark.sources.schemas import VERIFIED_EXTRACT

OK = "ok"
BAD_SHAPE = "bad_shape"
BAD_NUMBER = "bad_number"

# Null representations used by database clients.
MISSING_VALUES = ("", "NULL")

# A field is either fully quoted with inner quotes doubled, or has no commas, quotes or line breaks.
# Possessive quantifiers keep matching linear in the length of the record.
_FIELD = r'(?:"(?:[^"]++|"")*+"|[^,"\r\n]*+)'


def parse_export_lines(lines: DataFrame, schema: str = VERIFIED_EXTRACT) -> DataFrame:
    """Drop header lines and add ``status`` and the typed fields of ``schema`` to each record.

    The status is ``bad_shape`` for malformed fields or a wrong field count, and ``bad_number`` if a
    non-null ``bigint`` field is not a 64-bit integer. All parsed fields of a bad record are null.
    """
    fields = StructType.fromDDL(schema).fields
    record = col("record_text")
    is_well_formed = record.rlike(rf"\A{_FIELD}(?:,{_FIELD}){{{len(fields) - 1}}}\z")
    tokens = regexp_extract_all(concat(lit(","), record), lit(f",({_FIELD})"), 1)
    raw, values = col("_raw"), col("_values")
    unquoted = array(*[_parse_field(raw[index]) for index in range(len(fields))])

    status = when(raw.isNull(), BAD_SHAPE)
    for index, field in enumerate(fields):
        if field.dataType == LongType():
            status = status.when(_is_invalid_integer(values[index]), BAD_NUMBER)
    typed_columns = {
        field.name: when(col("status") == OK, values[index].try_cast(field.dataType))
        for index, field in enumerate(fields)
    }
    return (
        lines.filter(col("line_no") > 1)
        .withColumn("_raw", _evaluate_once(when(is_well_formed, tokens)))
        .withColumn("_values", _evaluate_once(unquoted))
        .withColumn("status", _evaluate_once(status.otherwise(OK)))
        .withColumns(typed_columns)
        .drop("_raw", "_values")
    )


def _evaluate_once(value: Column) -> Column:
    """Wrap ``value`` in a generator so Spark does not inline it at each use in a later filter."""
    return explode(array(value))


def _parse_field(raw: Column) -> Column:
    null_tokens = [*MISSING_VALUES, *(f'"{value}"' for value in MISSING_VALUES)]
    unquoted = replace(substring(raw, 2, length(raw) - 2), lit('""'), lit('"'))
    return (
        when(raw.isin(null_tokens), None)
        .when(raw.startswith('"'), unquoted)
        .otherwise(raw)
    )


def _is_invalid_integer(value: Column) -> Column:
    is_integer = value.rlike(r"\A[+-]?[0-9]+\z") & value.try_cast("bigint").isNotNull()
    return value.isNotNull() & ~is_integer
