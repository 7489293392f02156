"""Reading fields out of raw JSON request bodies.

A body is parsed once into a VARIANT with ``try_parse_json``; that rejects
invalid JSON and repeated keys.  Field access then reads the binary variant,
so each key costs a lookup rather than a re-parse of the text.

Status of a body:

* ``malformed_json`` -- not valid JSON, or an object repeating a key;
* ``empty_body``     -- valid JSON that is not a non-empty object
  (``{}``, ``[]``, ``null``, a bare string or number);
* ``ok``             -- a non-empty object.

"Present" means the key exists, whatever its value: a key holding JSON null
is present, and ``from_json`` could not tell the two apart.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.functions.coerce import (
    PLAIN_DECIMAL_PATTERN, WHOLE_NUMBER_PATTERN, coerce_decimal,
)

VARIANT_COL = "_body"
KEYS_COL = "_keys"
TEXTS_COL = "_texts"

MALFORMED = "malformed_json"
EMPTY = "empty_body"
OK = "ok"

_NUMBER_KIND = r"^(TINYINT|SMALLINT|INT|BIGINT|DECIMAL|FLOAT|DOUBLE)"
# Strings and anything else up to a number, then the number.  Putting numbers
# in quotes keeps a parser from rewriting them.
_UP_TO_NUMBER = r'\G((?:"[^"\\]*+(?:\\.[^"\\]*+)*+"|[^"0-9-])*+)(-?[0-9][0-9.eE+-]*+)'


def with_parsed_body(df: DataFrame, payload: str = "payload") -> DataFrame:
    """Add the parsed variant of ``payload``, its top-level keys and their texts.

    The parser stops after the first complete value, so text after it would
    go unnoticed.  Inside an array and inside an object such text is an error
    in at least one of the two.
    """
    alone = F.expr(f"try_parse_json('[' || `{payload}` || ']')").isNotNull()
    body = F.expr(f"variant_get(try_parse_json('{{\"b\":' || `{payload}` || '}}'), '$.b')")
    quoted = F.regexp_replace(F.col(payload), _UP_TO_NUMBER, '$1"$2"')
    texts = F.when(F.col(VARIANT_COL).isNotNull(), F.from_json(quoted, "map<string,string>"))
    return (df.withColumn(VARIANT_COL, F.when(alone, body))
              .withColumn(TEXTS_COL, texts)
              .withColumn(KEYS_COL, F.map_keys(TEXTS_COL)))


def body_status() -> Column:
    """Classify a body parsed by :func:`with_parsed_body`."""
    keys = F.col(KEYS_COL)
    repeated = F.size(keys) != F.size(F.array_distinct(keys))
    return (F.when(F.col(VARIANT_COL).isNull(), F.lit(MALFORMED))
             .when(keys.isNotNull() & repeated, F.lit(MALFORMED))
             .when(keys.isNull() | (F.size(keys) == 0), F.lit(EMPTY))
             .otherwise(F.lit(OK)))


def first_missing(required: list[str]) -> Column:
    """The first required key (in the given order) the object lacks, else NULL."""
    wanted = F.array(*[F.lit(k) for k in required])
    return F.try_element_at(F.array_except(wanted, F.col(KEYS_COL)), F.lit(1))


def with_fields(df: DataFrame, keys: list[str]) -> DataFrame:
    """Add, once per key, the value, its kind and its string form.

    Derived checks then read these columns instead of re-extracting the
    value from the variant for every rule that looks at it.
    """
    cols = {}
    for key in keys:
        value = F.expr(f"variant_get({VARIANT_COL}, '$.{key}')")
        cols[f"_{key}_v"] = value
    df = df.withColumns(cols)
    extra = {}
    for key in keys:
        v = F.col(f"_{key}_v")
        extra[f"_{key}_kind"] = F.schema_of_variant(v)
        extra[f"_{key}_str"] = F.try_variant_get(v, "$", "string")
        extra[f"_{key}_raw"] = F.col(TEXTS_COL)[key]
        extra[f"_{key}_present"] = F.array_contains(F.col(KEYS_COL), F.lit(key))
        extra[f"_{key}_null"] = F.is_variant_null(v)
    return df.withColumns(extra)


class JsonField:
    """Typed views of one top-level key of a body prepared by :func:`with_fields`."""

    def __init__(self, key: str):
        self.key = key
        self.value = F.col(f"_{key}_v")
        self._kind = F.col(f"_{key}_kind")
        self._str = F.col(f"_{key}_str")

    @property
    def present(self) -> Column:
        return F.col(f"_{self.key}_present")

    @property
    def kind(self) -> Column:
        return self._kind

    @property
    def is_null(self) -> Column:
        """Present with JSON null."""
        return self.present & F.col(f"_{self.key}_null")

    @property
    def is_string(self) -> Column:
        return self._kind == F.lit("STRING")

    @property
    def is_number(self) -> Column:
        return self._kind.rlike(_NUMBER_KIND)

    @property
    def is_boolean(self) -> Column:
        return self._kind == F.lit("BOOLEAN")

    @property
    def string_value(self) -> Column:
        """The value when it is a JSON string, with escapes resolved."""
        return F.when(self.is_string, self._str)

    @property
    def raw_number(self) -> Column:
        """A JSON number exactly as written in the body (``1e9``, ``1.00``)."""
        return F.when(self.is_number, F.col(f"_{self.key}_raw"))

    @property
    def text(self) -> Column:
        """The value as text: strings unquoted, numbers as written, other
        values as their JSON text; NULL when absent or JSON null."""
        return (F.when(self.is_string, self._str)
                 .when(self.is_number, self.raw_number)
                 .when(self.is_boolean, self._str)
                 .when(self.present & ~F.col(f"_{self.key}_null"), F.to_json(self.value)))

    def decimal(self, precision: int, scale: int) -> Column:
        """A number or plain numeric string, rounded half away from zero;
        NULL when it is neither or overflows."""
        number = F.when(self.is_number, coerce_decimal(self._str, precision, scale))
        text = F.when(self.is_string & self._str.rlike(PLAIN_DECIMAL_PATTERN),
                      coerce_decimal(self._str, precision, scale))
        return F.coalesce(number, text)

    @property
    def whole_number(self) -> Column:
        """A whole number, or the text of one, that fits in BIGINT; else NULL."""
        # 19 digits before the point hold every BIGINT; a fraction too small
        # for the 19 after it still shows as a difference between doubles.
        as_decimal = self._str.try_cast("decimal(38,19)")
        whole = (as_decimal == F.floor(as_decimal)) & (as_decimal.cast("double") == self._str.try_cast("double"))
        number = F.when(self.is_number & whole,
                        as_decimal.try_cast("bigint"))
        text = F.when(self.is_string & self._str.rlike(WHOLE_NUMBER_PATTERN),
                      self._str.try_cast("bigint"))
        return F.coalesce(number, text)

