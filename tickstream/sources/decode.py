"""Decoding of topic records into typed trades and articles.

Values are parsed permissively with a fixed schema: malformed JSON, a
non-object or a null value gives a row whose fields are all null, and a field
of an unfitting JSON type (a fractional or quoted volume, a string price, a
numeric ticker) is null on its own.  No record is dropped here; filters downstream decide.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StringType, StructField, StructType, VariantType

from tickstream import schemas
from tickstream.functions.time import epoch_ms_to_time, epoch_s_to_time

TRADE_FIELDS = tuple(f.name for f in schemas.TRADE_VALUE.fields)
NEWS_FIELDS = tuple(f.name for f in schemas.NEWS_VALUE.fields)


#: JSON as the standard has it: no single quotes, no NaN.
_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def only_value(value: Column, kind: DataType) -> Column:
    """``value`` parsed as one JSON value of ``kind`` and nothing else, in an array of one; null for anything else.

    Parsed in a list with an empty element after it: text behind the value then
    ends the list early, spoils it or adds an element.
    """
    after = "[]" if isinstance(kind, ArrayType) else "{}"
    listed = F.from_json(F.concat(F.lit("["), value.cast("string"), F.lit(f",{after}]")), ArrayType(kind), _STRICT)
    return F.transform(F.array(listed), lambda found: F.when(F.size(found) == 2, found[0]))


def checked_texts(fields: StructType) -> StructType:
    """``fields`` with variants for texts: a variant knows whether the JSON had a string there."""
    return StructType([StructField(f.name, VariantType()) if isinstance(f.dataType, StringType) else f for f in fields])


def text_field(variant: Column) -> Column:
    """The text in a field of ``checked_texts``; null if the JSON had no string there."""
    return F.when(F.schema_of_variant(variant) == "STRING", F.try_variant_get(variant, "$", "string"))


def is_json_object(value: Column) -> Column:
    """Whether ``value`` is one JSON object and nothing else; false for null."""
    fields = StructType([StructField("ticker", VariantType())])
    return F.coalesce(only_value(value, fields)[0].isNotNull(), F.lit(False))


def decode_value(records: DataFrame, value_schema, keep: tuple[str, ...] = ("partition", "offset")) -> DataFrame:
    """Parse each record's UTF-8 JSON ``value`` with ``value_schema`` and flatten it.

    The parsed struct is unpacked with a generator (``inline`` of a
    one-element array).  Filters on decoded fields then stay above the
    parse: pushed below it, as Catalyst does with a plain projection, each
    filtered field would re-parse the JSON, and ahead of an exchange that
    spreads the records the parse would even run before the spreading.
    A null value unpacks to a row of nulls.  Text fields are parsed as
    variants, which know whether the JSON had a string there.
    """
    flat = records.select(*keep, F.inline(only_value(F.col("value"), checked_texts(value_schema))))

    def field(f: StructField) -> Column:
        return text_field(F.col(f.name)).alias(f.name) if isinstance(f.dataType, StringType) else F.col(f.name)

    return flat.select(*keep, *map(field, value_schema))


def decode_trade_records(records: DataFrame, keep: tuple[str, ...] = ("partition", "offset")) -> DataFrame:
    """Trade records to ``keep`` columns, the five trade fields and ``event_time``.

    ``event_time`` is ``trade_timestamp`` read as epoch milliseconds.
    """
    return decode_value(records, schemas.TRADE_VALUE, keep).withColumn(
        "event_time", epoch_ms_to_time("trade_timestamp")
    )


def decode_news_records(records: DataFrame, keep: tuple[str, ...] = ("partition", "offset")) -> DataFrame:
    """News records to ``keep`` columns, the seven article fields and ``news_time``.

    ``news_time`` is ``published_at`` read as epoch seconds.
    """
    return decode_value(records, schemas.NEWS_VALUE, keep).withColumn("news_time", epoch_s_to_time("published_at"))
