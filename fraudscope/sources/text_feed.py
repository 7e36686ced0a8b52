"""The transaction feed as delimited text, with times written as text.

Files hold one record per transaction, with a header, fields quoted by ``"``
where needed (a quote inside is doubled) and line breaks inside quotes.  A
field left out is NULL and ``""`` is the empty text.  A record may span lines,
so a file is read by one task; an export in many files is read in parallel.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fraudscope.sources.transactions import TRANSACTION_SCHEMA

TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?"
OFFSET = r"([Zz]|[+-][0-9]{2}:?[0-9]{2})"
RAW = "_raw"


def utc_time(text: Column) -> Column:
    """The instant of an ISO-8601 text; without an offset it is UTC, whatever the session's time zone."""
    zoned = F.when(text.rlike(TIME + OFFSET + "$"), text).when(text.rlike(TIME + "$"), F.concat(text, F.lit("Z")))
    return zoned.try_cast("timestamp")


def read_text_feed(spark: SparkSession, path: str) -> DataFrame:
    """Typed feed rows with ``reason`` and ``record``, both null for readable records.

    ``reason`` names the first field that cannot be read (``bad_timestamp``), or
    is ``bad_record`` where the number of fields is wrong; ``record`` is the text.
    """
    fields = [T.StructField(f.name, T.StringType()) for f in TRANSACTION_SCHEMA.fields]
    schema = T.StructType([*fields, T.StructField(RAW, T.StringType())])
    empty = uuid.uuid4().hex  # stands for "" while NULL and the empty text are told apart
    options = {"header": True, "multiLine": True, "escape": '"', "emptyValue": empty, "columnNameOfCorruptRecord": RAW, "maxCharsPerColumn": -1}
    rows = spark.read.schema(schema).options(**options).csv(path)
    rows = rows.withColumns({f.name: F.when(F.col(f.name) == empty, "").otherwise(F.col(f.name)) for f in fields})

    reasons, typed = [F.when(F.col(RAW).isNotNull(), "bad_record")], []
    for field in TRANSACTION_SCHEMA.fields:
        text = F.col(field.name)
        if isinstance(field.dataType, T.StringType):
            typed.append(text)
            continue
        value = utc_time(text) if isinstance(field.dataType, T.TimestampType) else text.try_cast(field.dataType)
        reasons.append(F.when(text.isNotNull() & value.isNull(), f"bad_{field.name}"))
        typed.append((F.nanvl(value, F.lit(None).cast("double")) if field.name == "amount" else value).alias(field.name))
    reason = F.coalesce(*reasons)
    record = F.when(reason.isNotNull(), F.coalesce(F.col(RAW), F.to_csv(F.struct(*[f.name for f in fields]))))
    return rows.select(*typed, reason.alias("reason"), record.alias("record"))
