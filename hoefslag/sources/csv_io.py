"""CSV scans and sinks in the dialects the register, lookup and location files use.

Every column is read as text, so identifiers keep their leading zeros and
nothing is inferred. Writers keep values exactly (no trimming, empty strings
stay empty, quotes are doubled) and can add a byte-order mark and CRLF lines.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Header names of a register file, and the canonical names they map to.
REGISTER_HEADER = ["Postcode", "Naam manege", "Straat en huisnummer", "Plaats", "Telefoonnummer (indien beschikbaar)"]
REGISTER_NAMES = ["postcode", "naam_manege", "straat_en_huisnummer", "plaats", "telefoonnummer"]
REGISTER_FILE_GLOB = "*_manege.csv"
BOM = "\ufeff"
HEADERS_AT_ONCE = 16  # files whose header is read at the same time
RECORDS_PER_FILE = 500_000  # at most, as one task reads a whole file: about 55 MB of locations


def _reader(spark: SparkSession, sep: str):
    # Quoted fields may hold line breaks, so a file is read by one task; large
    # tables should come in many files. An unquoted empty field is null and a quoted one ("") an empty string:
    # the null marker is set to a character that never occurs in text, so
    # the empty string no longer doubles as null.
    return (spark.read.option("header", True).option("sep", sep).option("quote", '"').option("escape", '"')
            .option("multiLine", True).option("inferSchema", False).option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False).option("encoding", "UTF-8")
            .option("nullValue", "\u0000").option("emptyValue", ""))


def read_csv(spark: SparkSession, path: str | Sequence[str], sep: str = ",") -> DataFrame:
    """Read headed CSV with every column as a string; empty fields are null
    and quoted empty fields empty strings. A byte-order mark before the first
    header name is dropped."""
    df = _reader(spark, sep).csv(path)
    return df.toDF(*[c.lstrip(BOM) for c in df.columns])


def list_files(spark: SparkSession, folder: str, glob: str) -> list[tuple[str, str]]:
    """(path, source name) of every CSV file of ``folder`` whose name matches
    ``glob``, and of every part file inside a sub-folder whose name matches it
    (a CSV written by Spark is a folder of part files). Only the listing is
    read, never the contents."""
    import fnmatch
    import posixpath

    listing = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder)
               .select("path").collect())
    root = folder.rstrip("/").split(":", 1)[-1]
    out = []
    for r in listing:
        rel = r.path.split(":", 1)[-1]
        rel = rel[rel.find(root) + len(root):].lstrip("/") if root in rel else posixpath.basename(rel)
        parts = rel.split("/")
        if len(parts) == 1 and fnmatch.fnmatch(parts[0], glob):
            out.append((r.path, parts[0]))
        elif len(parts) == 2 and fnmatch.fnmatch(parts[0], glob) and parts[1].endswith(".csv"):
            out.append((r.path, parts[0]))
    return sorted(out)


def read_register_files(spark: SparkSession, folder: str, glob: str = REGISTER_FILE_GLOB) -> DataFrame:
    """Read every register file of a folder into one table.

    Files are found by name pattern (plain files, or folders of part files
    written by Spark); it is an error if none matches or a file lacks one of
    the five register header names. Columns are matched by name, in any
    order, extra columns are ignored. Files sharing a header layout are read
    together by one scan; the result has ``source_file`` (the file or folder
    name) and the five register fields, all strings.
    """
    files = list_files(spark, folder, glob)
    if not files:
        raise FileNotFoundError(f"no file matching {glob!r} in {folder}")
    layouts: dict[tuple[str, ...], list[str]] = {}
    with ThreadPoolExecutor(HEADERS_AT_ONCE) as pool:
        headers = list(pool.map(lambda file: tuple(read_csv(spark, file[0]).columns), files))
    for (path, _source), header in zip(files, headers, strict=True):
        missing = [h for h in REGISTER_HEADER if h not in header]
        if missing:
            raise ValueError(f"{path} lacks the column(s) {missing}")
        layouts.setdefault(header, []).append(path)
    # One row per listed file: a table whose size is the number of files.
    sources = spark.createDataFrame(files, "_path string, source_file string")
    out = None
    for paths in layouts.values():
        df = read_csv(spark, paths).select(
            F.col("_metadata.file_path").alias("_path"),
            *[F.col(f"`{h}`").alias(n) for h, n in zip(REGISTER_HEADER, REGISTER_NAMES)])
        df = df.join(F.broadcast(sources), "_path").select("source_file", *REGISTER_NAMES)
        out = df if out is None else out.unionByName(df)
    return out


def write_csv(df: DataFrame, path: str, sep: str = ",", bom: bool = False, crlf: bool = False,
              header: Sequence[str] | None = None) -> None:
    """Write headed CSV, one file per partition or more if it has over
    ``RECORDS_PER_FILE`` rows, values kept exactly: nulls as empty fields, empty
    strings as ``""``, quotes doubled. ``bom`` puts a UTF-8 byte-order mark before
    each file's header; ``crlf`` ends lines with CR LF; ``header`` renames the
    columns in the file."""
    names = list(header) if header is not None else list(df.columns)
    if bom:
        names[0] = BOM + names[0]
    out = df.toDF(*names)
    (out.write.mode("overwrite").option("maxRecordsPerFile", RECORDS_PER_FILE)
     .option("header", True).option("sep", sep).option("quote", '"').option("escape", '"').option("nullValue", "").option("emptyValue", '""')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .option("lineSep", "\r\n" if crlf else "\n").option("encoding", "UTF-8").csv(path))


def write_locations_csv(df: DataFrame, path: str, bom: bool = False) -> None:
    """Locations dialect: ';' separated (with a byte-order mark after backfill)."""
    write_csv(df, path, sep=";", bom=bom)


def write_register_csv(df: DataFrame, path: str) -> None:
    """Register dialect: ',' separated with CRLF lines and the register header."""
    write_csv(df.select(*REGISTER_NAMES), path, sep=",", crlf=True, header=REGISTER_HEADER)


def write_lookup_csv(df: DataFrame, path: str) -> None:
    """Legacy lookup dialect: ',' separated with a byte-order mark."""
    write_csv(df.select(*REGISTER_NAMES), path, sep=",", bom=True, header=REGISTER_HEADER)


def write_register_per_province(df: DataFrame, folder: str, provinces: Sequence[str]) -> list[str]:
    """One register file per province, named '<province>_manege.csv' with '-'
    as '_' (each a Spark CSV folder). Returns the paths written."""
    written = []
    for p in provinces:
        path = f"{folder.rstrip('/')}/{p.replace('-', '_')}_manege.csv"
        write_register_csv(df.filter(F.col("province") == p), path)
        written.append(path)
    return written
