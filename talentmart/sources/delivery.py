"""Deliveries of CSV records, held as one text per record with the name of its source.

A record's fields are the columns of its source's table. Everything here is built from
column functions, so records with quoted line breaks can be read in parallel.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from talentmart import schemas

# A field behind its comma: in double quotes with inner quotes doubled, or plain.
FIELD = r',(?:"[^"]*+(?:""[^"]*+)*+"|[^",\r\n]*+)'

# How a value of each type is written.
NUMBERS = {"bigint": r"^[+-]?[0-9]+\z",
           "double": r"^[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\z"}
TIMESTAMP = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]+)?\z"


def converts(value: Column, type_name: str) -> Column:
    """Whether a text is a value of the type; any text is a string."""
    if type_name in NUMBERS:
        return F.regexp_like(value, F.lit(NUMBERS[type_name])) & value.try_cast(type_name).isNotNull()
    if type_name == "boolean":
        return F.lower(value).isin("true", "false")
    if type_name == "timestamp_ntz":
        return F.regexp_like(value, F.lit(TIMESTAMP)) & value.try_cast(type_name).isNotNull()
    return F.lit(True)


def split_record(record: Column) -> Column:
    """The fields of one CSV record without their quoting; NULL if it is not one record."""
    led = F.concat(F.lit(","), record)

    def bare(field: Column) -> Column:
        inner = F.replace(F.substring(field, F.lit(3), F.length(field) - 3), F.lit('""'), F.lit('"'))
        return F.when(field.startswith(',"'), inner).otherwise(F.substring(field, F.lit(2), F.length(field)))

    return F.when(F.regexp_like(led, F.lit(rf"^(?:{FIELD})+\z")),
                  F.transform(F.regexp_extract_all(led, F.lit(FIELD), F.lit(0)), bare))


def checked_records(delivery: DataFrame) -> DataFrame:
    """``record_id``, ``source`` and ``record`` with its ``values`` and ``bad_values``.

    ``values`` has the column name, type and text of every field, with empty fields as NULL. It is
    NULL if the source is unknown or the record does not have exactly one field for each of its
    columns. ``bad_values`` has the column name and text of those that do not convert.
    """
    columns = F.lit(None)
    for name, (schema, _key) in schemas.SOURCES.items():
        declared = F.array(*[F.struct(F.lit(f.name).alias("name"), F.lit(f.dataType.simpleString()).alias("type"))
                             for f in schema.fields])
        columns = F.when(F.col("source") == name, declared).otherwise(columns)
    # As the one element of an exploded array, the fields are split once, however often they are used.
    split = delivery.select("record_id", "source", "record", columns.alias("columns"),
                            F.explode(F.array(split_record(F.col("record")))).alias("fields"))
    values = F.transform("columns", lambda c, i: F.struct(
        c["name"].alias("column_name"), c["type"].alias("type"),
        F.nullif(F.get("fields", i), F.lit("")).alias("value")))

    def bad(v: Column) -> Column:
        fits = F.lit(True)
        for type_name in ("bigint", "double", "boolean", "timestamp_ntz"):
            fits = F.when(v["type"] == type_name, converts(v["value"], type_name)).otherwise(fits)
        return v["value"].isNotNull() & ~fits

    found = F.transform(F.filter("values", bad), lambda v: F.struct(v["column_name"], v["value"]))
    return (split.withColumn("values", F.when(F.size("fields") == F.size("columns"), values))
            .select("record_id", "source", "record", "values",
                    found.cast("array<struct<column_name:string,value:string>>").alias("bad_values")))


def delivered_values(delivery: DataFrame) -> DataFrame:
    """``record_id``, ``source`` and ``values`` of the records that have all their fields."""
    return checked_records(delivery).where("values IS NOT NULL").select("record_id", "source", "values")


def delivery_cast_failures(delivery: DataFrame) -> DataFrame:
    """Records with a value that does not convert to its column's type, and those values."""
    return checked_records(delivery).where(F.size("bad_values") > 0).select("record_id", "source", "bad_values")


def detected_types(delivery: DataFrame) -> DataFrame:
    """The narrowest type that all values of a column have, with the number that have each type."""
    kinds = {"bigint": "bigint", "double": "double", "boolean": "boolean", "timestamp": "timestamp_ntz"}
    values = delivered_values(delivery).select("source", F.inline("values"))
    counted = values.groupBy("source", "column_name").agg(
        F.count("value").alias("filled_count"),
        *[F.count_if(F.col("value").isNotNull() & converts(F.col("value"), t)).alias(f"{kind}_count")
          for kind, t in kinds.items()])
    detected = F.lit("string")
    for kind in reversed(kinds):
        detected = F.when(F.col(f"{kind}_count") == F.col("filled_count"), kind).otherwise(detected)
    return counted.withColumn(
        "detected_type", F.when(F.col("filled_count") == 0, "string").otherwise(detected))


def masked_job_titles(delivery: DataFrame) -> DataFrame:
    """Delivered job titles without the user names of the e-mail addresses in them."""
    title = F.element_at(F.filter("values", lambda v: v["column_name"] == "job_title"), 1)["value"]
    user = r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++(?=@[A-Za-z0-9])"
    return (delivered_values(delivery.where(F.col("source") == "job_postings_fact"))
            .select("record_id", F.regexp_replace(title, user, "").alias("masked_title")))
