"""JSON validation and parsing.

Spark's ``variant`` type is deliberately avoided: in Spark 4.1 it decodes strings with the JVM's default charset,
which corrupts accented characters on executors without a UTF-8 locale.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StringType, StructType

from tallyloom.functions.columns import map_lookup

JSON_OBJECT = r"\{"
JSON_ARRAY = r"\["
JSON_OBJECT_OR_ARRAY = r"[{\[]"

# Schema for an object with unknown keys. Every value is read as a string.
JSON_OBJECT_TYPE = MapType(StringType(), StringType())

_CORRUPT_RECORD_COLUMN = "_misfit"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
    "maxStringLen": str(2**31 - 1),
}
_STRING_ARRAY_TYPE = ArrayType(StringType())

_INSIDE_QUOTES = r'(?:[^"\\]++|\\.)*+'
_NAME_OR_STRING = rf'("{_INSIDE_QUOTES}"(?=\s*+:))|("){_INSIDE_QUOTES}(")'
_NUMBER_MEMBER_OR_STRING = (
    rf'(("){_INSIDE_QUOTES}"\s*+:\s*+)(-?\d[\d.eE+-]*+)|("{_INSIDE_QUOTES}")'
)
_OBJECT_IN_A_STRING_ELEMENT = (
    rf'([\[,]\s*+)"(?: |\\[ntr])*+\{{{_INSIDE_QUOTES}"(?=\s*+[,\]])'
)

# JSON type by a value's first character, after ``blank_string_values``. Any other character indicates a number.
_TYPE_BY_FIRST_CHARACTER = {
    "": "string",
    "{": "object",
    "[": "array",
    "t": "boolean",
    "f": "boolean",
}


def is_valid_json(text: Column, start_pattern: str) -> Column:
    """Check that ``text`` is exactly one valid JSON value whose opening matches ``start_pattern``."""
    # Spark stops parsing after the first value, so append a sentinel that makes trailing content fail the parse.
    # The sentinel includes a hash of the input, so the input cannot spoof it.
    digest = F.xxhash64(text).cast("string")
    with_sentinel = F.concat(F.lit("["), text, F.lit(',"end of '), digest, F.lit('"]'))
    return text.rlike(rf"\A\s*+{start_pattern}") & F.get(
        parse_json_document(with_sentinel, _STRING_ARRAY_TYPE), 1
    ).endswith(digest)


def parse_json_document(document: Column, schema: DataType) -> Column:
    """Parse JSON with ``schema``. Missing fields and type mismatches become null, and extra fields are ignored."""
    return F.from_json(document, schema, _STRICT_JSON_OPTIONS)


def extract_records(
    document: Column, path: Sequence[str], schema: StructType | MapType
) -> Column:
    """Extract the array at the nested ``path``, parsing each element with ``schema``; null if there is no array.

    A single malformed element would make Spark discard the whole array. Documents that do not match the schema are
    therefore reparsed element by element, so that only the malformed elements are lost.
    """
    root_path = ("root", *path)
    parsed_document = parse_json_document(
        F.concat(F.lit('{"root":'), document, F.lit("}")),
        _build_nested_schema(root_path, schema).add(_CORRUPT_RECORD_COLUMN, "string"),
    )
    # Parsing unquotes string elements, so a string containing a JSON object would be mistaken for a record.
    sanitized = F.regexp_replace(document, _OBJECT_IN_A_STRING_ELEMENT, "$1null")
    elements = _get_nested_field(
        parse_json_document(sanitized, _build_nested_schema(path, StringType())), path
    )
    fallback_records = F.transform(
        elements, lambda element: parse_json_document(element, schema)
    )

    def select_records(parsed: Column) -> Column:
        return F.when(
            parsed[_CORRUPT_RECORD_COLUMN].isNull(),
            _get_nested_field(parsed, root_path),
        ).otherwise(fallback_records)

    return F.transform(F.array(parsed_document), select_records)[0]


def blank_string_values(document: Column) -> Column:
    """Empty every string value, so that strings cannot be mistaken for other JSON types when read as text."""
    return F.regexp_replace(document, _NAME_OR_STRING, "$1$2$3")


def preserve_number_precision(blanked_document: Column) -> Column:
    """Quote numeric fields in ``blank_string_values`` output to avoid losing precision by parsing them as doubles."""
    return F.regexp_replace(blanked_document, _NUMBER_MEMBER_OR_STRING, "$1$2$3$2$4")


def json_type(value: Column) -> Column:
    """Return ``object``, ``array``, ``string``, ``boolean`` or ``number`` for a value after ``blank_string_values``."""
    type_name = map_lookup(F.substring(value, 1, 1), _TYPE_BY_FIRST_CHARACTER)
    return F.when(value.isNotNull(), F.coalesce(type_name, F.lit("number")))


def _build_nested_schema(path: Sequence[str], element_type: DataType) -> DataType:
    return reduce(
        lambda child_type, name: StructType().add(name, child_type),
        reversed(path),
        ArrayType(element_type),
    )


def _get_nested_field(value: Column, path: Sequence[str]) -> Column:
    return reduce(lambda parent, name: parent[name], path, value)
