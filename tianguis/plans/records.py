"""Record jobs: conform loose item lines to the item record, unpack stage documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tianguis.functions import records
from tianguis.session import configure
from tianguis.sources import envelopes, ndjson
from tianguis.sources.tables import read_table


def conform_records(spark: SparkSession, folder: str, record_type: str = "item") -> DataFrame:
    """Every object line of ``loose_items`` conformed to a record type, with its errors."""
    configure(spark)
    objs = ndjson.object_items(read_table(spark, folder, "loose_items"))
    return records.conform(objs, record_type, keep=["seq"])


def unpack_envelopes(spark: SparkSession, folder: str) -> DataFrame:
    """Item and error rows of every ``loose_items`` line read as a stage-output document."""
    configure(spark)
    lines = read_table(spark, folder, "loose_items")
    return envelopes.unpack(lines, "seq", "json")
