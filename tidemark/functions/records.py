"""The JSON message codec for employee records.

A message value is one JSON object from field name to text. Parsing binds the ten
record fields by exact, case-sensitive name, ignores other members and keeps the
text of every value unchanged; JSON numbers give their text as written.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.parsing import strict_bigint, value_text
from tidemark.schema import EMPLOYEE_COLUMNS, INTEGER_FIELDS, RECORD_SCHEMA


def decode(value: Column) -> Column:
    """Message bytes as UTF-8 text; NULL stays NULL."""
    return value.cast("string")


def members(text: Column) -> Column:
    """A JSON object's top-level members as a map of name to text, in one parse.

    NULL when the text is NULL, empty, malformed or not an object; ``{}`` gives an
    empty map. String members give their decoded text, JSON null gives NULL, and
    numbers, arrays and objects give their JSON text. Names match exactly.
    """
    both = F.from_json(between_marks(text), "array<map<string,string>>", STRICT)
    whole = (F.size(both) == 2) & (F.element_at(F.get(both, F.lit(1)), END) == "1")
    return F.when(whole, F.get(both, F.lit(0)))


# Spark's JSON reader stops after the first value of a text and takes more than JSON allows.
# Values are therefore parsed as the first of two elements, the second a mark of the end.
END = "_tidemark_end"
STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
RECORD_PARSE_SCHEMA = T.ArrayType(T.StructType(RECORD_SCHEMA.fields + [T.StructField(END, T.StringType())]))


STRING = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'
#: A member whose value is a number with a fraction or an exponent, which Spark's reader would write anew (1.50 as 1.5).
EXACT_MEMBER = r'"\s*+:\s*+-?\d++[.eE]'
#: From the last match on, everything up to such a number; strings and what is nested are passed whole.
UP_TO_NUMBER = (rf'\G((?:{STRING}|\A\s*+\{{|[\[{{](?:[^"\[\]{{}}]++|{STRING})*+[\]}}]|[^"\d\[{{-]++|-?\d++(?![.eE\d]))*+)'
                r'(-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+)(?=[\s,}])')


def with_exact_numbers(text: Column) -> Column:
    """JSON text in which numbers with a fraction or an exponent are strings, so that they keep their form.

    Only the object's own members are changed, up to the first that holds more than one
    level of nesting. Texts without such a member are not searched again.
    """
    return F.when(text.rlike(EXACT_MEMBER), F.regexp_replace(text, UP_TO_NUMBER, '$1"$2"')).otherwise(text)


def between_marks(text: Column) -> Column:
    return F.concat(F.lit("["), with_exact_numbers(text), F.lit(f',{{"{END}":"1"}}]'))


def record(text: Column) -> Column:
    """The ten record fields as text, in one parse of the value; read them with :func:`record_field`.

    Fields bind by exact name; string members give their decoded text, JSON null gives NULL.
    """
    return F.from_json(between_marks(text), RECORD_PARSE_SCHEMA, STRICT)


def record_field(parsed_record: Column, name: str) -> Column:
    return F.get(parsed_record, F.lit(0)).getField(name)


def record_is_object(parsed_record: Column) -> Column:
    """True when :func:`record` found one well-formed JSON object and nothing else."""
    whole = (F.size(parsed_record) == 2) & F.get(parsed_record, F.lit(0)).isNotNull() & \
        (F.get(parsed_record, F.lit(1)).getField(END) == "1")
    return F.coalesce(whole, F.lit(False))


def encode_record(df: DataFrame) -> Column:
    """One JSON object of text per row over the ten employee columns, nulls written out."""
    types = dict(df.dtypes)
    members = [value_text(F.col(c), types[c]).alias(c) for c in EMPLOYEE_COLUMNS]
    return F.to_json(F.struct(*members), {"ignoreNullFields": "false"})


def encode_text_record(columns: list[str]) -> Column:
    """One JSON object over text columns, nulls written out."""
    return F.to_json(F.struct(*[F.col(c) for c in columns]), {"ignoreNullFields": "false"})


def first_bad_integer(prefix: str = "") -> Column:
    """'bad_<field>' for the first of id, age, salary, experience_years that fails; else NULL.

    Reads the text columns ``<prefix><field>`` of the current DataFrame.
    """
    reason = F.lit(None).cast("string")
    for name in reversed(INTEGER_FIELDS):
        reason = F.when(strict_bigint(F.col(prefix + name)).isNull(), F.lit("bad_" + name)) \
                  .otherwise(reason)
    return reason
