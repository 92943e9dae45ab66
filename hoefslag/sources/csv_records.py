"""CSV files read by many tasks each, also where fields hold line breaks.

Spark reads a file of lines in blocks, but a block can begin in the middle of a
quoted field. Whether it does follows from the number of quotes in the blocks before
it, so quotes are counted first. Every task then joins the lines of its own
records, and only the records that cross from one block into the next are put
together afterwards.

Quotes inside a field must be doubled and the field quoted. A quote that is never closed
joins the lines up to the next quote into one record.
"""

from __future__ import annotations

import csv
import io
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hoefslag.session import shared_dir, ship_package
from hoefslag.sources.csv_io import BOM

PIECES = "path string, block long, number long, record string, continues boolean, unfinished boolean"
UNREADABLE = "_record"


def join_lines(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Records of the lines of one task, in file order. Each line has its path, block and
    number of quotes, and ``quoted`` if its block begins inside a quoted field."""
    block, number, waiting, continues = None, 0, [], False

    def unfinished():
        return pd.DataFrame([(*block, number, "\n".join(waiting), continues, True)],
                            columns=["path", "block", "number", "record", "continues", "unfinished"])

    for batch in batches:
        for name, lines in batch.groupby(["path", "block"], sort=False):
            if name != block:
                if waiting:
                    yield unfinished()
                block, number, waiting, continues = name, 0, [], bool(lines["quoted"].iloc[0])
            inside = continues if not waiting else True
            ends = np.flatnonzero((lines["quotes"].to_numpy().cumsum() + inside) % 2 == 0)
            text = lines["value"].to_numpy()
            if len(ends):
                starts = np.concatenate([[0], ends[:-1] + 1])
                records = text[starts]
                for i in np.flatnonzero(ends > starts):
                    records[i] = "\n".join(text[starts[i]:ends[i] + 1])
                if waiting:
                    records[0] = "\n".join([*waiting, records[0]])
                first = np.zeros(len(ends), bool)
                first[0] = continues
                yield pd.DataFrame({"path": name[0], "block": name[1], "number": number + np.arange(len(ends)),
                                    "record": records, "continues": first, "unfinished": False})
                number, waiting, continues = number + len(ends), [], False
                text = text[ends[-1] + 1:]
            waiting.extend(text)
    if waiting:
        yield unfinished()


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Every record of the CSV files at ``path`` as text, empty lines left out, with the
    ``path`` of its file and its place there: ``block`` (offset) and ``number`` in the block.

    The lines are checkpointed, as both passes must see the same blocks.
    """
    shared_dir(spark)
    ship_package(spark)
    lines = spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("block"), "value",
        F.regexp_count("value", F.lit('"')).alias("quotes")).checkpoint()
    before = Window.partitionBy("path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = lines.groupBy("path", "block").agg(F.sum("quotes").alias("n")) \
        .withColumn("quoted", F.coalesce(F.sum("n").over(before), F.lit(0)) % 2 == 1)
    # Blocks with a record that crosses their start or end: at most one short row for each
    # block of spark.sql.files.maxPartitionBytes, and few in practice.
    crossed = F.broadcast(blocks.filter(F.col("quoted") | (F.col("n") % 2 == 1)).select("path", "block", "quoted"))

    def pieces(how: str) -> DataFrame:
        found = lines.join(crossed, ["path", "block"], how).withColumn("quoted", F.coalesce("quoted", F.lit(False)))
        return found.select("path", "block", "value", "quotes", "quoted").mapInPandas(join_lines, PIECES)

    part = F.col("continues") | F.col("unfinished")
    in_file = Window.partitionBy("path").orderBy("block", "number")
    split = pieces("inner").filter(part).withColumn("of", F.count_if(~F.col("continues")).over(in_file))
    split = split.groupBy("path", "of").agg(F.array_sort(F.collect_list(F.struct("block", "number", "record"))).alias("p"))
    split = split.select("path", F.col("p")[0]["block"].alias("block"), F.col("p")[0]["number"].alias("number"),
                         F.array_join(F.col("p.record"), "\n").alias("record"))
    records = pieces("left").filter(~part).select(*split.columns).unionByName(split)
    return records.withColumn("record", F.regexp_replace("record", "\r\\z", "")).filter(F.col("record") != "")


def fields(record: Column | str, n: int, sep: str = ",") -> Column:
    """The ``n`` fields of a record as a struct of texts ``f0``, ``f1``, ..., and the record itself
    as ``_record`` if it has another number of fields."""
    schema = ", ".join([*(f"f{i} string" for i in range(n)), f"{UNREADABLE} string"])
    return F.from_csv(record, F.lit(schema), {
        "sep": sep, "quote": '"', "escape": '"', "multiLine": "true", "nullValue": "\u0000", "emptyValue": "",
        "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false", "maxCharsPerColumn": "-1",
        "columnNameOfCorruptRecord": UNREADABLE, "mode": "PERMISSIVE"})


def read_large_csv(spark: SparkSession, path: str, sep: str = ",", unreadable: bool = False) -> DataFrame:
    """Headed CSV files with the same columns, all as text: empty fields are null and quoted
    empty fields empty strings. Each file is read by as many tasks as it has blocks.
    With ``unreadable`` the column ``_record`` holds the text of each record that has too
    few or too many fields, and is null for the others."""
    records = read_records(spark, path)
    is_header = (F.col("block") == 0) & (F.col("number") == 0)
    header = records.filter(is_header).first()
    if header is None:
        raise ValueError(f"{path} has no header")
    names = next(csv.reader(io.StringIO(header.record.lstrip(BOM), newline=""), delimiter=sep))
    rows = records.filter(~is_header)
    row = rows.select(fields("record", len(names), sep).alias("r"))
    return row.select(*(F.col(f"r.f{i}").alias(name) for i, name in enumerate(names)),
                      *([F.col(f"r.{UNREADABLE}")] if unreadable else []))
