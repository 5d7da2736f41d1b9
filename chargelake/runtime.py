"""Runtime helpers for Spark jobs: shared scratch space, checkpoints and concurrent actions."""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import suppress
from typing import TypeVar

import pyarrow as pa
from py4j.protocol import Py4JError
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from chargelake.storage.folders import Folder

MAX_CONCURRENT_ACTIONS = 8

_scratch_folders: dict[str, str] = {}

Result = TypeVar("Result")


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder, reachable from every executor, that ``spark.checkpoint.dir`` names.

    A local session that names none gets a temporary folder for the life of the process. A cluster must name
    one, because a folder on one machine is invisible to the others and is lost with it.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach."
            )
        folder = _create_temp_folder()
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def _create_temp_folder() -> str:
    temp_dir = tempfile.mkdtemp(prefix="chargelake-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir


def resolve_output_folder(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir`` if given, or else a unique path in shared scratch space."""
    return (
        output_dir.rstrip("/")
        if output_dir
        else f"{get_shared_folder(spark)}/chargelake-{uuid.uuid4().hex}"
    )


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` to a reliable checkpoint, which survives executor loss."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def _get_scratch_folder(spark: SparkSession) -> str:
    """Return this process's folder in shared scratch space, which is removed on exit."""
    shared_folder = get_shared_folder(spark)
    if shared_folder not in _scratch_folders:
        scratch_folder = Folder.at(
            spark, f"{shared_folder}/chargelake-scratch-{uuid.uuid4().hex}"
        )
        atexit.register(_remove_if_reachable, scratch_folder)
        _scratch_folders[shared_folder] = scratch_folder.path
    return _scratch_folders[shared_folder]


def _remove_if_reachable(made: Folder) -> None:
    with suppress(Py4JError, OSError):
        made.remove()


def materialize_to_scratch(rows: DataFrame, *partition_by: str) -> DataFrame:
    """Write ``rows`` to Parquet in shared scratch space and read them back, giving Spark accurate size statistics.

    A checkpoint inherits the size estimate of its query plan. Iterative self-joins square that estimate on every
    iteration, until computing it takes longer than the query itself.
    """
    spark = rows.sparkSession
    path = f"{_get_scratch_folder(spark)}/{uuid.uuid4().hex}"
    rows.write.partitionBy(*partition_by).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType
) -> DataFrame:
    """Create a small DataFrame from local values, using Arrow so that the optimizer knows its exact size."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Result]
) -> list[Result]:
    """Run independent Spark actions concurrently, so that small ones do not leave the cluster idle.

    All actions finish before the first failure is raised, so no write is still in flight when the caller retries.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
