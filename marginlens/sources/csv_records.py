"""Split CSV lines into fields and map them to columns using each file's header.

Spark's CSV reader applies a schema by position and expects all files to share one layout. Exports
differ in column order and in which columns they have, and malformed lines must be distinguished
from invalid values, so lines are read as text and split with built-in expressions.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_join,
    array_position,
    col,
    concat,
    create_map,
    explode,
    length,
    lit,
    nullif,
    regexp_extract_all,
    replace,
    size,
    split,
    transform,
    try_element_at,
    when,
)

from marginlens.sources.schemas import Feed

# Strings that represent null in the exports.
NULL_TOKENS = ("", "NA", "N/A", "NaN", "null", "NULL")

# Matches a quoted or unquoted field and its trailing comma. Possessive quantifiers prevent a JVM
# stack overflow on long fields.
_FIELD_PATTERN = r'\G("[^"]*+(?:""[^"]*+)*+"|(?!")[^,]*+),'


def split_fields(line: Column) -> Column:
    """Split a line into raw fields, stopping at the first field with malformed quoting."""
    matches = regexp_extract_all(concat(line, lit(",")), lit(_FIELD_PATTERN), 1)
    return when(line.contains('"'), matches).otherwise(split(line, ","))


def _is_fully_parsed(fields: Column, line: Column) -> Column:
    return array_join(fields, ",") == line


def _unquote(field: Column) -> Column:
    inner = field.substr(lit(2), length(field) - 2)
    return when(field.startswith('"'), replace(inner, lit('""'), lit('"'))).otherwise(
        field
    )


def _parse_field(field: Column) -> Column:
    null_values = [*NULL_TOKENS, *[f'"{token}"' for token in NULL_TOKENS]]
    return when(~field.isin(null_values), _unquote(field))


def optimizer_barrier(expr: Column) -> Column:
    """Wrap an expression in a generator so the optimizer cannot inline it at every reference."""
    return explode(array(expr))


def parse_header(files: DataFrame, feeds: Sequence[Feed]) -> DataFrame:
    """Replace each file's `header` with its `width` and the `positions` of the feed's columns.

    A missing column has a null position. A header with malformed quoting has a null width, so
    every line in that file fails the field count check.
    """
    columns_by_feed = create_map(
        *[item for feed in feeds for item in (lit(feed.name), lit(list(feed.columns)))]
    )
    fields = split_fields(col("header"))
    header_names = transform(fields, _unquote)
    positions = transform(
        columns_by_feed[col("feed")],
        lambda name: nullif(array_position(header_names, name), lit(0)).cast("int"),
    )
    width = when(_is_fully_parsed(fields, col("header")), size(fields))
    return files.withColumns({"width": width, "positions": positions}).drop("header")


def map_fields_to_columns(lines: DataFrame) -> DataFrame:
    """Add `values` in the feed's column order, and a rejection `reason` for malformed lines."""
    fields = col("fields")
    ordered_fields = transform(
        "positions", lambda position: try_element_at(fields, position)
    )
    is_well_formed = _is_fully_parsed(fields, col("text")) & size(fields).eqNullSafe(
        col("width")
    )
    return (
        lines.withColumn("fields", optimizer_barrier(split_fields(col("text"))))
        .withColumn("reason", when(~is_well_formed, "bad_shape"))
        .withColumn(
            "values", optimizer_barrier(transform(ordered_fields, _parse_field))
        )
        .drop("fields", "width", "positions")
    )
