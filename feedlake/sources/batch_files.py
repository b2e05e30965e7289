"""Batch files: the JSON files in which fetched envelopes arrive.

A batch comes in ``part_count`` files, each a JSON array of envelopes or one
envelope a line. Parts may come late, twice or broken.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlake.functions.json import parse_whole, string_field, text_of


def envelopes_of(body: Column, layout: Column) -> Column:
    """A file's envelopes as an array of VARIANT; null when any of it can't be parsed."""
    lines = F.transform(F.filter(F.split(body, r"\r?\n"), lambda x: F.trim(x) != ""), parse_whole)
    whole = F.when(~F.exists(lines, lambda x: x.isNull()), lines)
    return F.when(layout == "lines", whole).otherwise(F.try_variant_get(parse_whole(body), "$", "array<variant>"))


def parsed_files(files: DataFrame) -> DataFrame:
    """``files`` with their ``envelopes`` instead of their body, null for a file that can't be read."""
    return files.withColumn("envelopes", envelopes_of(F.col("body"), F.col("format"))).drop("body")


def first_arrivals(parsed: DataFrame) -> DataFrame:
    """The earliest file of each part."""
    first = parsed.groupBy("source_name", "batch_id", "part_no").agg(F.min(F.struct("arrived_at", "file_id")).alias("r"))
    return parsed.join(first.select("r.file_id"), "file_id", "left_semi").dropDuplicates(["file_id"])


def readable_parts(files: DataFrame) -> DataFrame:
    """The earliest readable file of each part, with its ``envelopes``."""
    return first_arrivals(parsed_files(files).where("envelopes is not null"))


def whole_batches(parts: DataFrame) -> DataFrame:
    """``source_name`` and ``batch_id`` of the batches of which every part is there."""
    known = parts.where("part_no between 1 and part_count").groupBy("source_name", "batch_id")
    return known.agg(F.count(F.lit(1)).alias("n"), F.max("part_count").alias("parts")).where("n = parts").select("source_name", "batch_id")


def landed_rows(parts: DataFrame) -> DataFrame:
    """The envelopes of ``parts`` as landed rows, numbered by part and position."""
    sizes = parts.select("source_name", "batch_id", F.struct("part_no", F.size("envelopes").alias("n")).alias("part"))
    sizes = sizes.groupBy("source_name", "batch_id").agg(F.collect_list("part").alias("sizes"))
    before = F.aggregate("sizes", F.lit(0), lambda n, p: n + F.when(p["part_no"] < F.col("part_no"), p["n"]).otherwise(0))
    rows = parts.join(sizes, ["source_name", "batch_id"]).withColumn("before", before)
    rows = rows.select("source_name", "batch_id", "extracted_at", "before", F.posexplode("envelopes").alias("at", "e"))
    e = F.col("e")
    return rows.select(
        "source_name", "batch_id", (F.col("before") + F.col("at")).cast("int").alias("line_no"),
        string_field(e, "$.endpoint").alias("endpoint"), text_of(e, "$.source_item_id").alias("source_item_id"),
        F.to_json(F.try_variant_get(e, "$.payload", "variant")).alias("payload"), F.col("extracted_at").alias("landed_at"),
    )
