"""File-to-file jobs: the same plans reading and writing the exchanged CSV files.

Locations arrive as a headed ';' export, the register as a folder of ','
province files, lookup results as a ',' file with a byte-order mark. Every
column is read as text. The jobs write headed CSV folders (one file per
partition) and return the path written.

CSV rows carry no sequence number, so where the table jobs break ties on
``seq`` these jobs break them on the remaining fields, which keeps the result
deterministic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hoefslag.plans.enrich import backfill, enrich, enrich_then_backfill
from hoefslag.plans.harvest import harvest
from hoefslag.plans.lookup import legacy_rows, lookup
from hoefslag.sources import csv_io
from hoefslag.sources.csv_records import read_large_csv

ONE_TASK_BYTES = 128 << 20  # a larger file is shared by several tasks
FINAL_COLUMNS = ["location_id", "loaded_at", "postcode_laden", "pc6", "name", "street", "place", "phone", "kvk"]


def read_exchanged(spark: SparkSession, path: str, sep: str) -> DataFrame:
    """A headed CSV file or folder, all columns as text. Spark reads a file whose fields may
    hold line breaks by one task, so large files are read by records instead."""
    sizes = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    largest = sizes.agg(F.max("length").alias("length")).first().length or 0
    return (read_large_csv if largest > ONE_TASK_BYTES else csv_io.read_csv)(spark, path, sep=sep)


def read_locations(spark: SparkSession, path: str) -> DataFrame:
    """The ';' locations export, all columns as text."""
    return read_exchanged(spark, path, ";")


def read_lookup(spark: SparkSession, path: str) -> DataFrame:
    """A legacy lookup file (',' with a byte-order mark) in register field names.
    Columns are found by their header, in any order; one that is missing is an error."""
    df = read_exchanged(spark, path, ",")
    if missing := set(csv_io.REGISTER_HEADER) - set(df.columns):
        raise ValueError(f"{path} lacks the column(s) {sorted(missing)}")
    return df.select(*(df[f"`{h}`"].alias(n) for h, n in zip(csv_io.REGISTER_HEADER, csv_io.REGISTER_NAMES, strict=True)))


def enrich_locations_job(spark: SparkSession, locations_csv: str, register_dir: str, out: str) -> str:
    """Enrich the locations export from the register files; write ';' CSV."""
    result = enrich(read_locations(spark, locations_csv), csv_io.read_register_files(spark, register_dir))
    csv_io.write_locations_csv(result, out)
    return out


def backfill_locations_job(spark: SparkSession, locations_csv: str, lookup_csv: str, out: str) -> str:
    """Fill blank fields of the locations export from the lookup file; write ';' CSV
    with a byte-order mark."""
    csv_io.write_locations_csv(backfill(read_locations(spark, locations_csv), read_lookup(spark, lookup_csv)), out, bom=True)
    return out


def enrich_and_backfill_job(spark: SparkSession, locations_csv: str, register_dir: str, lookup_csv: str,
                            out: str) -> str:
    """Enrich from the register files, fill blanks from the lookup file, and
    write the final table as ';' CSV with a byte-order mark, with no files
    between the steps."""
    final = enrich_then_backfill(read_locations(spark, locations_csv), csv_io.read_register_files(spark, register_dir),
                                 read_lookup(spark, lookup_csv))
    csv_io.write_locations_csv(final.select(*FINAL_COLUMNS), out, bom=True)
    return out


def harvest_job(spark: SparkSession, register_pages: DataFrame, locations_csv: str, out_dir: str,
                provinces: str | None = None, max_places: int = 0) -> list[str]:
    """Harvest stored pages into register files: one '<province>_manege.csv'
    per wanted province, or a single 'register_manege.csv' without a
    province option."""
    result = harvest(register_pages, read_locations(spark, locations_csv), provinces, max_places)
    if provinces:
        from hoefslag.functions.regions import parse_province_list

        return csv_io.write_register_per_province(result, out_dir, [k for k, _ in parse_province_list(provinces)])
    path = f"{out_dir.rstrip('/')}/register_manege.csv"
    csv_io.write_register_csv(result, path)
    return [path]


def lookup_job(spark: SparkSession, locations_csv: str, directory_pages: DataFrame, out: str) -> str:
    """Look the export's postcodes up in the stored second directory and write
    the legacy lookup file (',' with a byte-order mark)."""
    rows = legacy_rows(lookup(read_locations(spark, locations_csv), directory_pages))
    csv_io.write_lookup_csv(rows.select(*csv_io.REGISTER_NAMES), out)
    return out


def read_final(spark: SparkSession, path: str) -> DataFrame:
    """Read back a final table written by ``enrich_and_backfill_job``."""
    return read_locations(spark, path).select(*[F.col(c) for c in FINAL_COLUMNS])
