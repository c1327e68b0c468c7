"""Parses JSON documents, each an array of objects, into records.

Parsing runs in Python because Spark's JSON functions accept trailing text after the closing
bracket and parse numbers as doubles. The product catalogue needs strict validation, exact costs
and the raw text of rejected objects.
"""

import json
import re

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, NumericType

from marginlens.sources import schemas

_RECORD_SCHEMA = schemas.to_struct_type(
    {
        "file_name": schemas.TEXT,
        "record_no": schemas.COUNT,
        "text": schemas.TEXT,
        "reason": schemas.TEXT,
        "values": ArrayType(schemas.TEXT),
    }
)


def split_documents(documents: DataFrame, feed: schemas.Feed) -> DataFrame:
    """Return one row per object in each `body`, with `values` as strings in feed column order.

    A body that is not an array of objects yields one row with `record_no` 0 and reason `bad_json`.
    An object with a value of the wrong JSON type is flagged with reason `bad_value`.
    """
    numeric_flags = {
        name: isinstance(dtype, NumericType) for name, dtype in feed.columns.items()
    }
    arrow_schema = to_arrow_schema(_RECORD_SCHEMA)

    # Helpers are nested so they are pickled by value: executors may not have the library installed.
    class JsonNumber(str):
        """A JSON number preserved as its source text."""

    def reject_constant(constant):
        raise ValueError(f"{constant} is not JSON")

    def is_valid_value(value, is_numeric):
        if value is None:
            return True
        # A JSON escape can encode an unpaired surrogate, which is not valid Unicode text.
        is_text = type(value) is str and not re.search("[\ud800-\udfff]", value)
        return isinstance(value, JsonNumber) if is_numeric else is_text

    def extract_values(obj):
        values = [obj.get(name) for name in numeric_flags]
        is_valid = all(map(is_valid_value, values, numeric_flags.values()))
        return {"values": values} if is_valid else {"reason": "bad_value"}

    whitespace = r"[ \t\n\r]*"
    opening, comma, closing = (
        re.compile(whitespace + re.escape(c) + whitespace) for c in "[,]"
    )

    def iter_records(body, decoder):
        end, separator = 0, opening.match(body)
        if separator and closing.fullmatch(body, separator.end()):
            return
        while separator and body.startswith("{", start := separator.end()):
            obj, end = decoder.raw_decode(body, start)
            yield {"text": body[start:end], **extract_values(obj)}
            separator = comma.match(body, end)
        if not end or not closing.fullmatch(body, end):
            raise ValueError("not an array of objects")

    def parse_document(body, decoder):
        try:
            return [
                {"record_no": i, **rec}
                for i, rec in enumerate(iter_records(body, decoder), 1)
            ]
        except (ValueError, RecursionError):
            return [{"record_no": 0, "text": body, "reason": "bad_json"}]

    def parse_batches(batches):
        decoder = json.JSONDecoder(
            parse_float=JsonNumber, parse_int=JsonNumber, parse_constant=reject_constant
        )
        for batch in batches:
            for file_name, body in zip(batch["file_name"], batch["body"]):
                records = parse_document(body.as_py(), decoder)
                rows = [
                    {"file_name": file_name.as_py(), **record} for record in records
                ]
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    return (
        documents.where(col("body") != "")
        .select("file_name", "body")
        .mapInArrow(parse_batches, _RECORD_SCHEMA)
        .withColumns({"feed": lit(feed.name), "split": lit(None).cast("bigint")})
    )
