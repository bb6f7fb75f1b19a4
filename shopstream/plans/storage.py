"""Where jobs keep their outputs and state.

Outputs and state live under a shared folder: the session setting
``spark.shopstream.workDir`` when present, else the folder the cluster names
in ``spark.checkpoint.dir``. Nothing is written to a machine-local temporary
folder.

An output is a folder of plain Parquet datasets, one for each run of its job,
named ``run=<time>-<id>``. Readers take the newest one that is finished, which
Spark marks with a ``_SUCCESS`` file. So a run replaces what was there before, a
run that stops halfway changes nothing, and nothing is ever deleted here.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from shopstream.sources.files import exists, folder_names

WORK_DIR_CONF = "spark.shopstream.workDir"
# Version of the on-disk layout of job folders; a new layout starts new folders.
LAYOUT = "layout4"


def work_dir(spark: SparkSession) -> str:
    """The shared folder for outputs and state of this session's jobs."""
    base = spark.conf.get(WORK_DIR_CONF, None) or spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        raise ValueError(f"set {WORK_DIR_CONF} or spark.checkpoint.dir to a shared folder")
    return base.rstrip("/")


def job_dir(spark: SparkSession, job: str, data_dir: str) -> str:
    """A stable folder for ``job`` over the input at ``data_dir``.

    The same job over the same input always maps to the same folder, so a
    rerun resumes or supersedes its earlier output instead of starting afresh.
    """
    tag = hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:12]
    return f"{work_dir(spark)}/shopstream/{LAYOUT}/{job}/{tag}"


def publish(df: DataFrame, path: str, made_from: str = "", partition_by: Sequence[str] = ()) -> DataFrame:
    """Write ``df`` as the newest run of the output at ``path``; return it as written.

    ``made_from`` names the input, so that a later run can tell with
    :func:`is_current` whether there is anything to do.
    """
    at = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S.%f")
    run = f"{path}/run={at}-{uuid.uuid4().hex[:8]}-{made_from}"
    df.write.partitionBy(*partition_by).parquet(run)
    return df.sparkSession.read.schema(df.schema).parquet(run)


def newest_run(spark: SparkSession, path: str) -> str | None:
    """Folder of the newest finished run of the output at ``path``."""
    runs = sorted((n for n in folder_names(spark, path) if n.startswith("run=")), reverse=True)
    return next((f"{path}/{n}" for n in runs if exists(spark, f"{path}/{n}/_SUCCESS")), None)


def is_current(spark: SparkSession, path: str, made_from: str) -> bool:
    """Whether the output at ``path`` was made from the input ``made_from``."""
    run = newest_run(spark, path)
    return run is not None and run.endswith(f"-{made_from}")


def published(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame | None:
    """The output at ``path``; None before the first finished run."""
    run = newest_run(spark, path)
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(run) if run else None
