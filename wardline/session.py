"""Spark session settings and shared folders.

Jobs never pick a machine-local folder on a cluster: checkpoints, stream state and
written results live under the shared folder the cluster names in
``spark.checkpoint.dir``. Only a local session that names none gets a fresh temporary
folder of its own.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from datetime import date

from pyspark.sql import SparkSession

from wardline.functions.periods import to_date

# Run date used when the session names none (``spark.wardline.as_of``).
DEFAULT_AS_OF = date(2026, 11, 29)

AS_OF_KEY = "spark.wardline.as_of"
OUTPUT_KEY = "spark.wardline.output.dir"
HISTORY_FROM_KEY = "spark.wardline.history.from"
HISTORY_TO_KEY = "spark.wardline.history.to"

SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    app: str = "wardline",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    conf: dict | None = None,
) -> SparkSession:
    """A session with the settings the jobs expect (UTC, AQE with skew-join handling)."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    settings = dict(SESSION_DEFAULTS)
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the cluster.

    Reads ``spark.checkpoint.dir`` (or the folder the context already uses). A local
    session without one gets a fresh temporary folder; a cluster session without one is
    an error, because executor-local folders do not survive lost executors.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir", None)
    if root:
        return root
    if not _is_local(spark):
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    root = tempfile.mkdtemp(prefix="wardline-checkpoints-")
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir() or root


def output_root(spark: SparkSession) -> str:
    """Where jobs write their result tables: ``spark.wardline.output.dir`` or under checkpoints."""
    configured = spark.conf.get(OUTPUT_KEY, None)
    if configured:
        return configured
    return _join(checkpoint_root(spark), "wardline-output")


def fresh_folder(spark: SparkSession, name: str) -> str:
    """A new, empty folder for one run of a job (stream checkpoints, staged tables)."""
    return _join(output_root(spark), f"{name}-{uuid.uuid4().hex[:12]}")


def job_folder(spark: SparkSession, name: str, source: str) -> str:
    """The lasting folder of a job over one input folder: a later call resumes from it."""
    return _join(output_root(spark), f"{name}/{source_tag(source)}")


def source_tag(folder: str) -> str:
    """A stable folder name for results derived from one input folder.

    Results of different inputs never share a folder, while reruns over the same input
    land in the same place and replace what they recompute.
    """
    import hashlib

    clean = folder.rstrip("/")
    digest = hashlib.sha1(clean.encode("utf-8")).hexdigest()[:10]
    return f"source={os.path.basename(clean) or 'root'}-{digest}"


def run_date(spark: SparkSession) -> date:
    """The run date: ``spark.wardline.as_of`` when set, else the library default."""
    value = spark.conf.get(AS_OF_KEY, None)
    return to_date(value) if value else DEFAULT_AS_OF


def history_range(spark: SparkSession) -> tuple[date | None, date | None]:
    """Optional first and last run dates of history jobs from the session."""
    first = spark.conf.get(HISTORY_FROM_KEY, None)
    last = spark.conf.get(HISTORY_TO_KEY, None)
    return (to_date(first) if first else None, to_date(last) if last else None)


def _join(root: str, name: str) -> str:
    if "://" in root or root.startswith("file:"):
        return root.rstrip("/") + "/" + name
    return os.path.join(root, name)


_SHIPPED_KEY = "spark.wardline.package.shipped"
_BATCH_KEY = "spark.sql.execution.arrow.maxRecordsPerBatch"
# Rows that go to a Python worker at once unless the application sets its own number: texts may be long.
_BATCH_ROWS = 1_000


def ship_to_executors(spark: SparkSession) -> None:
    """Make the ``wardline`` package importable by Python workers of this session.

    Jobs that run Python on executors (grouped-map state functions, workbook decoding)
    pickle their functions by module name. When the package is not installed on the
    executors, a zip of it is distributed once per context with ``addPyFile``, exactly
    as ``--py-files`` would. Batches for the workers are kept small in this session.
    """
    conf = spark.sparkContext.getConf()
    if conf.get(_BATCH_KEY, None) is None:
        spark.conf.set(_BATCH_KEY, str(_BATCH_ROWS))
    if spark.conf.get(_SHIPPED_KEY, None) == spark.sparkContext.applicationId or conf.get(_SHIPPED_KEY, None):
        return
    import zipfile

    package_dir = os.path.dirname(os.path.abspath(__file__))
    target = os.path.join(tempfile.mkdtemp(prefix="wardline-pyfiles-"), "wardline.zip")
    with zipfile.ZipFile(target, "w", zipfile.ZIP_DEFLATED) as archive:
        for base, _dirs, files in os.walk(package_dir):
            for name in files:
                if name.endswith((".py", ".sql")):
                    full = os.path.join(base, name)
                    archive.write(full, os.path.relpath(full, os.path.dirname(package_dir)))
    spark.sparkContext.addPyFile(target)
    spark.conf.set(_SHIPPED_KEY, spark.sparkContext.applicationId)
