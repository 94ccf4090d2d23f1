"""Column functions for JSON held in text cells.

Feeds carry JSON objects inside string cells. A cell counts as well formed only
when it holds exactly one strict JSON object: double-quoted names and strings,
no NaN/Infinity, nothing but white space after the closing brace. Everything
here is a built-in Spark expression, so decoding stays inside whole-stage
codegen and runs wherever the rows are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Jackson switches that make Spark's JSON reader strict.
STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "allowNumericLeadingZeros": "false",
    "allowUnquotedFieldNames": "false",
    "allowComments": "false",
    "allowUnquotedControlChars": "false",
    "allowBackslashEscapingAnyCharacter": "false",
}

# A JSON integer literal, a JSON number, and the two JSON booleans, matched
# against the whole cell.
JSON_INTEGER_PATTERN = r"^-?(0|[1-9][0-9]*)\z"
JSON_NUMBER_PATTERN = r"^-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"
JSON_BOOLEAN_PATTERN = r"^(true|false)\z"

# Follows each cell in its wrapping array, to show that the parser got there.
END_KEY = "__end"


def _as_column(text: Column | str) -> Column:
    return F.col(text) if isinstance(text, str) else text


def parse_as_array(text: Column | str, schema: T.StructType) -> Column:
    """Parse a cell as the first of two elements of a JSON array, an end mark being the second.

    The parser stops at the first closing bracket, so the mark is missing
    after a cell such as ``{"a":1}] junk``. Other text after the object,
    truncation and single quotes give a NULL array or one of another length.
    """
    wrapped = F.concat(F.lit("["), _as_column(text), F.lit(f',{{"{END_KEY}":true}}]'))
    marked = T.StructType([*schema.fields, T.StructField(END_KEY, T.BooleanType())])
    return F.from_json(wrapped, T.ArrayType(marked), STRICT_JSON_OPTIONS)


def single_object(parsed: Column) -> Column:
    """The object of a :func:`parse_as_array` result, NULL unless the end mark follows it."""
    return F.when((F.size(parsed) == 2) & F.get(parsed, F.lit(1))[END_KEY], F.get(parsed, F.lit(0)))


def decode_object(text: Column | str, schema: T.StructType) -> Column:
    """Decode a cell holding one strict JSON object into a struct of ``schema``.

    A malformed cell, a NULL cell, and a cell whose value is not an object
    give NULL. Keys missing from the cell give NULL fields; a value of the
    wrong JSON type nulls only its own field. Where the result feeds several
    columns, prefer :func:`with_decoded`, which parses each cell once.
    """
    return single_object(parse_as_array(text, schema))


def with_decoded(df: DataFrame, text: str, schema: T.StructType, name: str) -> DataFrame:
    """Add column ``name`` holding the decoded object of column ``text``.

    The parse is its own projection, so the optimizer keeps one parse per
    row however many fields are read from the result. The object comes out
    of a one-element ``explode_outer`` (one output row per input row, NULLs
    kept): a filter on a decoded field, such as the ``user_id IS NOT NULL``
    a join infers, then stays above the parse instead of being pushed into
    the scan as a second parse of every cell.
    """
    if "variant" in schema.simpleString():
        allow_repeated_keys(df.sparkSession)
    parsed = f"{name}__parsed"
    with_parsed = df.withColumn(parsed, parse_as_array(text, schema))
    one = F.explode_outer(F.array(single_object(F.col(parsed)))).alias(name)
    return with_parsed.select(*[F.col(c) for c in df.columns], one)


def allow_repeated_keys(spark: SparkSession) -> None:
    """Let VARIANT values repeat a key, the last one counting, as everywhere else in a cell.

    Without this setting one repeated key hides the rest of its cell.
    """
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def is_malformed(text: Column | str, decoded: Column) -> Column:
    """True where a non-NULL cell did not decode to an object."""
    return _as_column(text).isNotNull() & decoded.isNull()


def variant_text(value: Column) -> Column:
    """The content of a VARIANT string, or another value's text; NULL for a JSON null."""
    return F.try_variant_get(value, "$", "string")


def text_as_written(value: Column | str, text: Column | str, key: str) -> Column:
    """The VARIANT ``value`` of ``key`` as text, a number as the object in ``text`` writes it.

    A JSON string gives its content. A VARIANT holds the number 1234.50 as
    1234.5, so a number of the same value that follows the key replaces it.
    """
    value = _as_column(value)
    number = rf'"{key}"[ \t\r\n]*:[ \t\r\n]*(-?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)'
    written = F.regexp_extract_all(_as_column(text), F.lit(number), F.lit(1))

    def text_of(read: Column) -> Column:
        same = F.filter(written, lambda w: w.try_cast("double") == read["text"].try_cast("double"))
        return F.when(read["is_number"], F.coalesce(F.get(same, F.lit(0)), read["text"])).otherwise(read["text"])

    # As an element of an array the value is read once, though it is named often.
    read = F.struct(variant_text(value).alias("text"), F.to_json(value).rlike("^-?[0-9]").alias("is_number"))
    return F.get(F.transform(F.array(read), text_of), F.lit(0))


# In the JSON text of a value: a signed decimal number inside quotes, or a number of any form.
_ACCEPTED_NUMBER = r'(?<=^")[+-]?[0-9]+(\.[0-9]+)?(?="\z)|^-?[0-9].*\z'


def _in_range(number: Column, dtype: T.DataType | str) -> Column:
    """``number`` unless it is too large for its type; decimals are NULL then already."""
    name = dtype if isinstance(dtype, str) else dtype.simpleString()
    if name not in ("float", "double"):
        return number
    # As an element of an array the number is computed once, though it is named twice.
    return F.get(F.filter(F.array(number), lambda n: F.abs(n) < float("inf")), F.lit(0))


def json_number_to(value: Column | str, dtype: T.DataType | str) -> Column:
    """A VARIANT holding a JSON number, or a string with only a signed decimal number, as ``dtype``, else NULL.

    The value is rounded once, from its exact decimal: 16777217 becomes the
    float 16777216, and 2.345 the decimal(18,2) 2.35. One that does not fit
    gives NULL. A number may have an exponent, a string may not.
    """
    # Other values give an empty text, which no type takes.
    text = F.regexp_extract(F.to_json(_as_column(value)), _ACCEPTED_NUMBER, 0)
    return _in_range(text.try_cast(dtype), dtype)


def decimal_text_to(text: Column | str, dtype: T.DataType | str) -> Column:
    """A text holding only a signed decimal number as ``dtype``, rounded once, else NULL."""
    text = _as_column(text)
    return _in_range(F.when(text.rlike(r"^[+-]?[0-9]+(\.[0-9]+)?\z"), text.try_cast(dtype)), dtype)


def decimal_text_to_float(text: Column | str) -> Column:
    """32-bit float of a text holding only a signed decimal number, else NULL."""
    return decimal_text_to(text, "float")
