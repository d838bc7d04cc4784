"""Strict JSON parsing that rejects malformed documents and distinguishes `0` from `"0"`.

Spark's parsers stop after the first value and ignore trailing content. To detect this, the text is
parsed as the array `[text, sentinel]`, where the sentinel is the hash of the text. The sentinel is
the second element only if the text contains exactly one value.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from acervo.functions.columns import ColumnOrName, column, let

_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_JSON_SPACE = " \t\r\n"
_OTHER_ESCAPE = r"\\\\|\\(?!uD[89A-F])"


def parse_object(text: ColumnOrName) -> Column:
    """Parse the text as a variant; null unless it is exactly one JSON object."""
    text, sentinel = column(text), F.xxhash64(text)
    parsed = F.try_parse_json(
        F.concat(F.lit("["), text, F.lit(","), sentinel.cast("string"), F.lit("]"))
    )

    def unwrap(items: Column) -> Column:
        return F.when(
            F.try_variant_get(items, "$[1]", "bigint") == sentinel,
            get_variant(items, "$[0]"),
        )

    return F.when(text.rlike(rf"\A[{_JSON_SPACE}]*\{{"), let(parsed, unwrap))


def parse_struct(text: ColumnOrName, fields: str) -> Column:
    """Parse the text as a struct of `name: type` fields; null if it does not match the schema.

    This is much faster than a variant for large numeric arrays.
    """
    text, sentinel = column(text), F.xxhash64(text)
    wrapped = F.concat(
        F.lit('{"items":['),
        text,
        F.lit(',{"_seal":'),
        sentinel.cast("string"),
        F.lit("}]}"),
    )
    schema = f"items array<struct<{fields}, _seal: bigint>>, _unparsed string"
    parsed = F.from_json(
        wrapped, schema, _STRICT | {"columnNameOfCorruptRecord": "_unparsed"}
    )

    def unwrap(result: Column) -> Column:
        is_valid = result["_unparsed"].isNull() & (
            F.get(result["items"], 1)["_seal"] == sentinel
        )
        return F.when(is_valid, F.get(result["items"], 0))

    return let(parsed, unwrap)


def parse_numbers(text: ColumnOrName, element_type: str = "double") -> Column:
    """Parse a single JSON array of numbers and nulls; null for any other input."""
    has_no_trailing_data = column(text).rlike(rf"\A[^\]]*+][{_JSON_SPACE}]*+\z")
    return F.when(
        has_no_trailing_data, F.from_json(text, f"array<{element_type}>", _STRICT)
    )


def get_variant(document: ColumnOrName, path: str) -> Column:
    """Return the variant at `path`. A missing key yields SQL NULL, but a JSON null does not."""
    return F.try_variant_get(document, path, "variant")


def is_string(value: Column) -> Column:
    return F.schema_of_variant(value).eqNullSafe("STRING")


def get_string(document: ColumnOrName, path: str) -> Column:
    """Return the string at `path`, or null if the value is missing or has another type."""
    return F.when(
        is_string(get_variant(document, path)),
        F.try_variant_get(document, path, "string"),
    )


def get_integer(document: ColumnOrName, path: str) -> Column:
    """Return the integer at `path`, or null if the value is missing or has another type."""
    is_integer = F.schema_of_variant(get_variant(document, path)) == "BIGINT"
    return F.when(is_integer, F.try_variant_get(document, path, "bigint"))


def get_compact_json(json_col: str, key: str) -> Column:
    """Extract the non-string value at `key` from a column of JSON objects, as compact JSON.

    Unlike a variant, this preserves key order and number formatting. Spark writes emoji as escaped
    surrogate pairs; to restore them, all other escapes are re-escaped and the text is decoded once.
    """
    compact = f"from_json(`{json_col}`, '`{key}` string').`{key}`"
    escaped = rf"""replace(regexp_replace({compact}, r'{_OTHER_ESCAPE}', '$0$0'), '"', r'\"')"""
    return F.expr(f"""string(try_parse_json('"' || {escaped} || '"'))""")
