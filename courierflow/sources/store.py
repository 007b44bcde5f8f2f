"""Derived tables: query results written once as parquet and read back.

A derived stream or table (the persisted status/position pairs, the status
snapshot, the typed streams) is written under the shared folder, in a
sub-folder named after the table and a digest of its input files and
parameters.  Later jobs read the written table instead of recomputing it;
a changed input gives a new digest and a fresh table.
"""

from __future__ import annotations

import hashlib
import json
import uuid
from collections.abc import Callable, Sequence
from functools import lru_cache
from pathlib import Path

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

from courierflow.session import shared_dir

# Bump when the layout or meaning of a stored table changes.
STORE_VERSION = 1
# The packages whose code decides what a derived table holds.
JOB_PACKAGES = ("functions", "operators", "plans", "sources")


@lru_cache(maxsize=1)
def code_version() -> str:
    """Digest of the source of the courier jobs, so a changed job never reads an older table."""
    root = Path(__file__).resolve().parent.parent
    h = hashlib.sha1()
    for f in sorted(f for part in JOB_PACKAGES for f in (root / part).rglob("*.py")):
        h.update(f.relative_to(root).as_posix().encode())
        h.update(f.read_bytes())
    return h.hexdigest()[:12]


def file_states(spark: SparkSession, files: Sequence[str]) -> list[tuple[str, int, int]]:
    """Each file's path, length and modification time, from one listing per folder."""
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    wanted = {jvm.org.apache.hadoop.fs.Path(f).toUri().getPath() for f in files}
    states = []
    for folder in {f.rsplit("/", 1)[0] for f in files}:
        path = jvm.org.apache.hadoop.fs.Path(folder)
        for status in path.getFileSystem(conf).listStatus(path):
            if status.getPath().toUri().getPath() in wanted:
                states.append((str(status.getPath()), status.getLen(), status.getModificationTime()))
    return sorted(states)


def _fingerprint(inputs: Sequence[DataFrame | str]) -> list[str]:
    """What identifies the inputs: a file rewritten under its old name counts as changed."""
    states: list[str] = []
    for item in inputs:
        if isinstance(item, DataFrame):
            states.extend(" ".join(map(str, s)) for s in file_states(item.sparkSession, item.inputFiles()))
        else:
            states.append(str(item))
    return sorted(states)


# Session setting naming the folder of derived tables; unset, they live in
# `courierflow/tables` under the shared checkpoint folder.  A fresh folder
# here makes a run rebuild every derived table instead of reusing them.
TABLES_DIR_CONF = "courierflow.tables.dir"


def tables_root(spark: SparkSession) -> str:
    """The folder holding every derived table of this session."""
    configured = spark.conf.get(TABLES_DIR_CONF, None)
    return configured.rstrip("/") if configured else f"{shared_dir(spark)}/courierflow/tables"


def table_dir(spark: SparkSession, name: str, inputs: Sequence[DataFrame | str], params: dict | None = None) -> str:
    """Folder of derived table `name` for these inputs and parameters."""
    key = json.dumps([STORE_VERSION, code_version(), name, params or {}, _fingerprint(inputs)], sort_keys=True, default=str)
    digest = hashlib.sha1(key.encode()).hexdigest()[:16]
    return f"{tables_root(spark)}/{name}/{digest}"


def exists(spark: SparkSession, path: str, marker: str | None = "_SUCCESS") -> bool:
    """True when a committed table (one with a `_SUCCESS` marker) is at `path`.

    With `marker=None`, true when the folder itself exists.
    """
    target, fs = _locate(spark, f"{path}/{marker}" if marker else path)
    return bool(fs.exists(target))


def _locate(spark: SparkSession, path: str):
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return target, target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def create_note(spark: SparkSession, path: str, told: dict) -> bool:
    """Write a small file that only one session can create; false when it is there already."""
    target, fs = _locate(spark, path)
    try:
        stream = fs.create(target, False)
    except Py4JJavaError:
        if fs.exists(target):
            return False
        raise
    stream.write(json.dumps(told).encode())
    stream.close()
    return True


def read_note(spark: SparkSession, path: str) -> dict | None:
    """What `create_note` wrote; None when there is nothing, or while another session still writes it."""
    target, fs = _locate(spark, path)
    if not fs.exists(target):
        return None
    stream = fs.open(target)
    try:
        return json.loads(spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
    except ValueError:
        return None
    finally:
        stream.close()


def folder_names(spark: SparkSession, folder: str) -> list[str]:
    """The names of what lies in a folder, sorted; none when it doesn't exist."""
    target, fs = _locate(spark, folder)
    return sorted(s.getPath().getName() for s in fs.listStatus(target)) if fs.exists(target) else []


def write_once(df: DataFrame, path: str) -> None:
    """Write a folder that appears complete or not at all; one that is there already stays as it is.

    A streaming job that is started again repeats its last micro-batch and finds the output here.
    """
    spark = df.sparkSession
    target, fs = _locate(spark, path)
    if fs.exists(target):
        return
    # Names with an underscore are not read as data.
    own = f"{path.rsplit('/', 1)[0]}/_writing-{uuid.uuid4().hex}"
    df.write.parquet(own)
    if not fs.rename(_locate(spark, own)[0], target):
        raise OSError(f"could not rename {own} to {path}")


def note_numbers(spark: SparkSession, folder: str) -> list[int]:
    """The numbers of the notes `<number>.json` in a folder, greatest first."""
    names = folder_names(spark, folder)
    return sorted((int(n.removesuffix(".json")) for n in names if n.endswith(".json") and n[0] != "."), reverse=True)


def materialize(
    spark: SparkSession,
    name: str,
    build: Callable[[], DataFrame],
    inputs: Sequence[DataFrame | str],
    params: dict | None = None,
    partition_by: Sequence[str] | None = None,
) -> DataFrame:
    """Write `build()` as derived table `name` unless it is already written; read it back.

    Every session writes to a folder of its own.  A note that only one of them can
    create names the folder that counts, so two that build the same table at once
    don't disturb each other.
    """
    path = table_dir(spark, name, inputs, params)
    told = read_note(spark, f"{path}/table.json")
    if told:
        return spark.read.parquet(told["folder"])
    own = f"{path}/{uuid.uuid4().hex}"
    writer = build().write
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(own)
    create_note(spark, f"{path}/table.json", {"folder": own})
    return spark.read.parquet(own)


def keep(df: DataFrame, name: str) -> DataFrame:
    """Write an intermediate result under the shared folder and read it back.

    Later steps then know its size, and lost executors don't make them compute it again.
    """
    path = f"{tables_root(df.sparkSession)}/steps/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
