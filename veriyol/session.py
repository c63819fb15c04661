"""Session helpers: building a session, and finding the shared folder jobs write into.

Jobs that must persist something (indexes, models, quarantine tables, streaming checkpoints)
write below one output root. On a cluster that root lives in the shared folder named by
``spark.checkpoint.dir`` (or in ``veriyol.output.dir`` when a deployment sets it); a
machine-local temporary folder is only used for a local-mode session that has neither.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import SparkSession

OUTPUT_DIR_CONF = "veriyol.output.dir"

# Part of the key of stored results. Raise it when a rule behind them changes, so that results
# stored by earlier versions are not used again.
RULES_VERSION = 4


def build_session(app_name: str = "veriyol", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs are written for.

    Adaptive execution stays on so that shuffle partitions coalesce and skewed join partitions
    are split at run time; the web UI is off because jobs run unattended.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.ui.enabled", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.execution.arrow.pyspark.enabled", "true"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, set to a fresh local folder only for local sessions."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not _is_local(spark):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach")
    folder = tempfile.mkdtemp(prefix="veriyol-checkpoint-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir() or folder


def output_root(spark: SparkSession) -> str:
    """Root folder for tables that jobs write (models, indexes, quarantine, text outputs)."""
    configured = spark.conf.get(OUTPUT_DIR_CONF, None)
    if configured:
        return configured.rstrip("/")
    return checkpoint_dir(spark).rstrip("/") + "/veriyol-output"


def run_folder(spark: SparkSession, job: str) -> str:
    """A folder for one run of ``job`` that no earlier run has used."""
    return f"{output_root(spark)}/{job}/run-{uuid.uuid4().hex[:12]}"


def job_folder(spark: SparkSession, job: str) -> str:
    """A stable folder for ``job``: re-running the job finds what earlier runs stored."""
    return f"{output_root(spark)}/{job}"


def input_folder(spark: SparkSession, job: str, data_dir: str) -> str:
    """The stable folder of ``job`` for the tables under ``data_dir``."""
    tag = hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:12]
    return f"{job_folder(spark, job)}/{tag}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on the file system that holds it (local, HDFS, object store)."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path))


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def input_signature(spark: SparkSession, paths: list[str]) -> str:
    """A short digest of the files under ``paths`` (names, sizes, modification times) and of
    ``RULES_VERSION``: equal inputs give equal digests, and any changed, added or removed file,
    like any changed rule, gives a new one."""
    entries = [f"rules:{RULES_VERSION}"]
    for path in paths:
        fs, root = _fs(spark, path)
        if not fs.exists(root):
            entries.append(f"{path}:missing")
            continue
        files = fs.listFiles(root, True)
        while files.hasNext():
            st = files.next()
            entries.append(f"{st.getPath().toString()}:{st.getLen()}:{st.getModificationTime()}")
    return hashlib.sha1("\n".join(sorted(entries)).encode()).hexdigest()[:16]


def subfolders(spark: SparkSession, folder: str) -> list[str]:
    """Names of the folders directly in ``folder``; none when it does not exist."""
    fs, root = _fs(spark, folder)
    return [st.getPath().getName() for st in fs.listStatus(root) if st.isDirectory()] \
        if fs.exists(root) else []


def completed_attempt(spark: SparkSession, folder: str) -> str | None:
    """The earliest attempt folder below ``folder`` that finished (it holds ``_complete``)."""
    fs, root = _fs(spark, folder)
    if not fs.exists(root):
        return None
    done = []
    for st in fs.listStatus(root):
        name = st.getPath().getName()
        if st.isDirectory() and name.startswith("attempt-"):
            marker = st.getPath().toString() + "/_complete/_SUCCESS"
            if path_exists(spark, marker):
                done.append((st.getModificationTime(), st.getPath().toString()))
    return min(done)[1] if done else None


def write_once(spark: SparkSession, folder: str, write) -> str:
    """Run ``write(target)`` into a new attempt folder below ``folder`` unless an earlier
    attempt already completed; return the completed attempt folder.

    Nothing is ever deleted: an interrupted attempt stays where it is and is simply ignored,
    and running again on the same input returns the earlier result unchanged.
    """
    done = completed_attempt(spark, folder)
    if done:
        return done
    target = f"{folder}/attempt-{uuid.uuid4().hex[:12]}"
    write(target)
    spark.createDataFrame([(target,)], "attempt string").coalesce(1).write.json(
        f"{target}/_complete")
    return target


def materialize(df):
    """Write ``df`` once as a Parquet table in the session's checkpoint folder and return it read
    back: later jobs read the stored rows instead of recomputing them, and the table survives
    the loss of any executor. Zstandard stores hashes and vectors in about half of the default's space."""
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark).rstrip('/')}/veriyol-tables/{uuid.uuid4().hex}"
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.parquet(path)


def is_directory(spark: SparkSession, path: str) -> bool:
    fs, root = _fs(spark, path)
    return bool(fs.exists(root) and fs.getFileStatus(root).isDirectory())
