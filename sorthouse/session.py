"""Spark session utilities: shared scratch storage and package distribution to executors."""

from __future__ import annotations

import atexit
import io
import pickle
import shutil
import tempfile
import threading
import uuid
import weakref
import zipfile
from dataclasses import dataclass
from pathlib import Path

from pyspark import Broadcast, SparkContext, cloudpickle
from pyspark.sql import DataFrame, SparkSession

from sorthouse.sources.storage import Storage, join_path

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_contexts_with_package: weakref.WeakSet[SparkContext] = weakref.WeakSet()
_ship_package_lock = threading.Lock()


def local_session(
    cores: int = 8, memory: str = "8g", extra_conf: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a local-mode session. On a cluster, pass your own session to the jobs."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName("sorthouse")
        .config("spark.driver.memory", memory)
        .config("spark.driver.extraJavaOptions", "-XX:+UseParallelGC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .config("spark.sql.shuffle.partitions", cores)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.artifact.isolation.enabled", "false")
        .config("spark.sql.codegen.cache.maxEntries", 2000)
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.python.unix.domain.socket.enabled", "true")
        .config(map=extra_conf or {})
        .getOrCreate()
    )


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory for intermediate results, on storage shared by all executors.

    The directory is set by ``spark.checkpoint.dir``. The setting is optional only in local mode,
    which falls back to a temporary directory that is deleted at process exit.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if shared_dir:
        return shared_dir
    if not _is_local(sc):
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share."
        )
    sc.setCheckpointDir(_create_process_temp_dir())
    return sc.getCheckpointDir()


def _is_local(sc: SparkContext) -> bool:
    return sc.master.partition("[")[0] == "local"


def _create_process_temp_dir() -> str:
    """Create a temporary directory that is deleted at process exit and return its URI."""
    temp_dir = tempfile.mkdtemp(prefix="sorthouse-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return f"file:{temp_dir}"


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory."""
    return join_path(get_shared_dir(spark), f"{prefix}-{uuid.uuid4().hex}")


def use_shared_checkpoints(spark: SparkSession) -> None:
    """Set Spark's checkpoint directory to the shared directory if it is not already set."""
    shared_dir = get_shared_dir(spark)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(shared_dir)


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to the shared directory so it survives executor loss."""
    use_shared_checkpoints(df.sparkSession)
    return df.checkpoint()


def publish_archive(spark: SparkSession, content: bytes, extension: str) -> str:
    """Write a code archive to a location accessible to executors and return its URI.

    Spark fetches the archive again for each new streaming query, so it must outlive all of them.
    """
    is_local = _is_local(spark.sparkContext)
    archive_dir = (
        _create_process_temp_dir() if is_local else scratch_path(spark, "package")
    )
    path = join_path(archive_dir, f"sorthouse-{uuid.uuid4().hex}.{extension}")
    storage = Storage(spark)
    storage.write_bytes(path, content)
    return storage.uri(path)


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in the session's Python workers, once per application."""
    package_dir = Path(__file__).parent
    sc = spark.sparkContext
    with _ship_package_lock:
        # If the package is not a directory, it came from an archive that Spark already distributes.
        if sc in _contexts_with_package or not package_dir.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
            for module_path in sorted(package_dir.rglob("*.py")):
                archive.write(module_path, module_path.relative_to(package_dir.parent))
        sc.addPyFile(publish_archive(spark, buffer.getvalue(), "zip"))
        _contexts_with_package.add(sc)


@dataclass(frozen=True)
class _CloudpickleWrapper:
    value: object

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self.value),)


def broadcast_object[T](spark: SparkSession, value: T) -> Broadcast[T]:
    """Broadcast a value that may contain local functions. Each worker deserializes it only once."""
    return spark.sparkContext.broadcast(_CloudpickleWrapper(value))
