"""Spark session settings and the shared work folder."""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

# Settings every job relies on: adaptive execution (runtime broadcast of small
# join sides, skew splitting where both join sides are fresh shuffles,
# partition coalescing) and UTC.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


# Settings for large inputs (tens of terabytes of locations, terabytes of
# stored pages) on a cluster:
# * many initial shuffle partitions, coalesced at run time to ~256 MB each;
# * hot postcodes: a partition over 5x the median and 256 MB is split;
# * the register side of an enrichment has at most one row per postcode
#   (bounded by the postcode domain, ~0.5 M real keys, ~100 MB), so the
#   runtime broadcast limit is raised to 256 MB: when the measured side is
#   below it the locations are dealt out but not sorted, above it the join
#   falls back to sort-merge;
# * page scans read 64 MB splits and the tokenizer gets Arrow batches of 512
#   pages, since single pages can be large.
CLUSTER_CONF = {
    "spark.sql.shuffle.partitions": "8000",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "5",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "256m",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "256m",
    "spark.sql.files.maxPartitionBytes": "64m",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "512",
}


def build_session(app: str = "hoefslag", master: str | None = None,
                  conf: dict[str, str] | None = None, cluster: bool = False) -> SparkSession:
    """Create or reuse a session with the settings the jobs expect; with
    ``cluster`` also the settings for large inputs (``CLUSTER_CONF``)."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(CLUSTER_CONF if cluster else {}), **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """Folder shared by the cluster for checkpoints and intermediate tables.

    It is the session's ``spark.checkpoint.dir`` (registered with the
    SparkContext if only the session setting carries it). When that is unset
    and Spark runs in local mode, a fresh folder is created and registered; on
    a cluster the setting is required, since a machine-local folder would be
    lost.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None)
    current = sc.getCheckpointDir()
    if configured and not current:
        sc.setCheckpointDir(configured)
    folder = configured or current
    if folder:
        return folder.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder the whole cluster shares")
    folder = tempfile.mkdtemp(prefix="hoefslag-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir() or folder


def work_folder(spark: SparkSession, name: str) -> str:
    """A new, unique sub-folder of the shared folder for one job run."""
    import uuid

    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by the Python workers of the session.

    The package is zipped once per Spark application and added with
    ``addPyFile``, which distributes it to every executor.
    """
    import os
    import zipfile

    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    out = os.path.join(tempfile.mkdtemp(prefix="hoefslag-pkg-"), "hoefslag.zip")
    with zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as zf:
        for root, _dirs, files in os.walk(pkg_dir):
            for name in files:
                if name.endswith((".py", ".sql")):
                    full = os.path.join(root, name)
                    zf.write(full, os.path.join("hoefslag", os.path.relpath(full, pkg_dir)))
    sc.addPyFile(out)
    _SHIPPED.add(app)
