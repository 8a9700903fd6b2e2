"""Strict JSON parsing for untrusted input, such as model responses and log lines.

``from_json`` is too permissive here: it ignores trailing content, coerces numbers to strings, and
returns the same result for malformed input as for an empty object.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    StringType,
    StructType,
)

from gapscope.functions.frames import with_columns_no_pushdown
from gapscope.functions.text import strip_whitespace

_VARIANT_KINDS = {
    StringType(): "STRING",
    BooleanType(): "BOOLEAN",
    IntegerType(): "BIGINT",
}


def with_json_object(df: DataFrame, output_col: str, text: Column) -> DataFrame:
    """Add a variant column for ``json_field``; null unless ``text`` is exactly one JSON object.

    The parser stops after the first value. To detect trailing content, the text is wrapped in an
    array with its own hash as a sentinel, which must then parse as the second element.
    """
    raw = F.col("_text")
    # Strip only when needed: it scans the whole string, and most inputs are already trimmed.
    trimmed = F.when(raw.startswith("{") & raw.endswith("}"), raw).otherwise(
        strip_whitespace(raw)
    )
    text_df = df.withColumn("_text", text).withColumn("_text", trimmed)
    text_df = text_df.withColumn("_seal", F.xxhash64("_text"))
    wrapped = F.concat(
        F.lit("["), "_text", F.lit(","), F.col("_seal").cast("string"), F.lit("]")
    )
    items = F.when(F.col("_text").startswith("{"), F.try_parse_json(wrapped))
    sentinel_matches = F.try_variant_get("_items", "$[1]", "bigint") == F.col("_seal")
    document = F.when(sentinel_matches, F.col("_items"))
    parsed_df = with_columns_no_pushdown(
        text_df.withColumn("_items", items), **{output_col: document}
    )
    return parsed_df.drop("_text", "_seal", "_items")


def json_field(document: Column, path: str, data_type: DataType) -> Column:
    """Extract the field at a dotted path. JSON type mismatches at any depth become null."""
    return _extract_typed_value(document, f"$[0].{path}", data_type)


def _extract_typed_value(parent: Column, path: str, data_type: DataType) -> Column:
    def extract_as(target_type: str) -> Column:
        return F.try_variant_get(parent, path, target_type)

    if isinstance(data_type, StructType):
        fields = [
            _extract_typed_value(parent, f"{path}.{f.name}", f.dataType).alias(f.name)
            for f in data_type
        ]
        return F.when(extract_as("struct<>").isNotNull(), F.struct(*fields))
    if isinstance(data_type, ArrayType):
        item_type = data_type.elementType
        return F.transform(
            extract_as("array<variant>"),
            lambda item: _extract_typed_value(item, "$", item_type),
        )
    variant_type = F.schema_of_variant(parent if path == "$" else extract_as("variant"))
    if isinstance(data_type, DoubleType):
        return F.when(~variant_type.isin("STRING", "BOOLEAN"), extract_as("double"))
    return F.when(
        variant_type == _VARIANT_KINDS[data_type], extract_as(data_type.simpleString())
    )
