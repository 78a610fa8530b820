"""Tables as folders that Spark's own writers fill.

An input table named ``t`` is the Parquet data at ``<root>/t.parquet``.  A table
that this library writes lies at ``<root>/t/``.  Each write is one folder below
it, which counts from the moment Spark has put its ``_SUCCESS`` file there: a
write that failed is never read, and readers see a table's old rows until the
new ones are complete.  Replacing a table starts anew with a ``full`` folder,
appending adds a ``load`` folder.  Nothing is deleted; expiring folders before
the latest ``full`` one is left to the storage's retention policy.

Files have the session's default format (``spark.sql.sources.default``, Parquet
unless set).  A table has one writer at a time.  Bronze has one table per feed.
"""

from __future__ import annotations

import atexit
import uuid
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Bronze table of each feed.
BRONZE_TABLES = {"remoteok": "array_sightings", "arbeitnow": "paged_sightings"}
# Stands for the rows that a table had before its first load.
EARLIER = "earlier"


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    p, fs = _fs(spark, path)
    return fs.exists(p)


def complete_writes(spark: SparkSession, root: str, name: str) -> list[str]:
    """The folders that make up a written table, in the order of their writing."""
    p, fs = _fs(spark, f"{root.rstrip('/')}/{name}/*/_SUCCESS")
    folders = sorted(status.getPath().getParent().getName() for status in fs.globStatus(p) or [])
    last_full = max((k for k, folder in enumerate(folders) if "-full-" in folder), default=0)
    return folders[last_full:]


# Of complete folders, which never change: looking into a file takes a job of its own.
_SCHEMAS: dict[str, StructType] = {}


def _schema(spark: SparkSession, path: str) -> StructType:
    if path not in _SCHEMAS:
        _SCHEMAS[path] = spark.read.load(path).schema
    return _SCHEMAS[path]


def _write(df: DataFrame, root: str, name: str, kind: str, tag: str) -> int:
    before = complete_writes(df.sparkSession, root, name)
    number = int(before[-1].split("-")[0]) + 1 if before else 1
    folder = f"{number:08d}-{kind}-{uuid.uuid4().hex[:12]}" + f"-{tag}" * bool(tag)
    path, written = f"{root.rstrip('/')}/{name}/{folder}", Observation()
    df.observe(written, F.count(F.lit(1)).alias("rows")).write.mode("errorifexists").save(path)
    _SCHEMAS[path] = df.schema
    return written.get["rows"]


def overwrite_table(df: DataFrame, root: str, name: str) -> int:
    """Replace a table's rows and schema; ``df`` may read the table itself.

    Returns the number of rows, counted while they are written.
    """
    return _write(df, root, name, "full", "")


def append_table(df: DataFrame, root: str, name: str, tag: str = "") -> int:
    """Add rows to a table; the name of their load ends in ``tag``.  Returns their number.

    Columns that the table lacks are added to it; rows older than a column read
    it as null.  A load should have all columns that are known by then.
    """
    return _write(df, root, name, "load", tag)


def few_rows(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """Rows that the driver holds, such as one for each load, as a table of one partition.

    They are part of the plan, so that reading them starts no Python process.
    """
    names = StructType.fromDDL(schema).fieldNames()
    return spark.createDataFrame(pa.table(dict(zip(names, map(list, zip(*rows)), strict=True))), schema).coalesce(1)


def is_written(spark: SparkSession, root: str, name: str) -> bool:
    """Whether this library has written the table under ``root``."""
    return bool(complete_writes(spark, root, name))


def _rows_before_loads(spark: SparkSession, root: str, name: str, folders: list[str]) -> bool:
    return not any("-full-" in folder for folder in folders) and path_exists(spark, table_path(root, name))


def table_loads(spark: SparkSession, root: str, name: str) -> list[str]:
    """The names of a table's loads, in their order; ``EARLIER`` are the rows from before."""
    folders = complete_writes(spark, root, name)
    return [EARLIER] * _rows_before_loads(spark, root, name, folders) + folders


def read_table(spark: SparkSession, root: str, name: str, loads: list[str] | None = None) -> DataFrame:
    """Scan one table; Catalyst pushes column pruning and filters into the scan.

    ``loads`` names those to read of the table's loads, for a stage that has
    seen the others.  Rows that lay at ``<root>/<name>.parquet`` before the first
    load stay part of the table.
    """
    folders = complete_writes(spark, root, name)
    if not folders:
        return spark.read.parquet(table_path(root, name))
    earlier = [table_path(root, name)] * _rows_before_loads(spark, root, name, folders)
    at = {folder: f"{root.rstrip('/')}/{name}/{folder}" for folder in folders}
    # The newest load has all columns that came up since the first one.
    schemas = [*[spark.read.parquet(p).schema for p in earlier], _schema(spark, at[folders[0]]), _schema(spark, at[folders[-1]])]
    fields = {}
    for field in [field for schema in schemas for field in schema.fields]:
        fields.setdefault(field.name.lower(), field)
    reader = spark.read.schema(StructType(list(fields.values())))
    parts = [reader.parquet(*earlier)] if earlier and (loads is None or EARLIER in loads) else []
    if paths := [at[folder] for folder in folders if loads is None or folder in loads]:
        parts.append(reader.load(paths))
    return reduce(DataFrame.unionByName, parts) if parts else spark.createDataFrame([], StructType(list(fields.values())))


def read_bronze(spark: SparkSession, root: str, source: str, loads: list[str] | None = None) -> DataFrame:
    if source not in BRONZE_TABLES:
        raise ValueError(f"unknown feed {source!r}; expected one of {sorted(BRONZE_TABLES)}")
    return read_table(spark, root, BRONZE_TABLES[source], loads)


def register_tables(spark: SparkSession, root: str, names: list[str] | tuple[str, ...], database: str = "jobsignal") -> list[str]:
    """Enter the written tables of a warehouse folder in Spark's catalog, as views.

    ``SELECT ... FROM <database>.<name>`` then works in this session, and in all
    others where the catalog is a shared metastore.  A view shows the table as it
    is now: register again after a table is replaced.  Tables of several loads
    are left out.  Returns the names entered.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    kind, entered = spark.conf.get("spark.sql.sources.default"), []
    for name in names:
        folders = complete_writes(spark, root, name)
        if len(folders) == 1:
            spark.sql(f"CREATE OR REPLACE VIEW {database}.{name} AS SELECT * FROM {kind}.`{root.rstrip('/')}/{name}/{folders[0]}`")
            entered.append(name)
    return entered


def scratch_root(spark: SparkSession) -> str:
    """Shared folder for intermediate tables: the cluster's checkpoint folder.

    Read from the session (``spark.checkpoint.dir``).  Only when that is unset,
    as in a local session, a private folder is created and registered.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        import tempfile

        root = tempfile.mkdtemp(prefix="jobsignal-")
        sc.setCheckpointDir(root)
        root = sc.getCheckpointDir() or root
    return root


def new_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh, uniquely named folder under the shared scratch root."""
    return f"{scratch_root(spark).rstrip('/')}/{purpose}-{uuid.uuid4().hex[:12]}"


def table_version(spark: SparkSession, paths: list[str]) -> tuple[tuple[str, int, int, int], ...]:
    """A cheap identity of the current contents of ``paths``.

    Per path: total length, number of files and the modification time, from
    one content summary and one status call; appending, replacing or
    removing a file changes it without listing every file from the driver.
    """
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    out = []
    for p in paths:
        path = jvm.org.apache.hadoop.fs.Path(p)
        fs = path.getFileSystem(conf)
        if not fs.exists(path):
            out.append((p, -1, -1, -1))
            continue
        summary = fs.getContentSummary(path)
        out.append((p, summary.getLength(), summary.getFileCount(), fs.getFileStatus(path).getModificationTime()))
    return tuple(out)


_CREATED: list[tuple[SparkSession, str]] = []


def scratch_count() -> int:
    """How many scratch folders this process has written and not yet removed."""
    return len(_CREATED)


def remove_scratch(first: int, last: int | None = None) -> None:
    """Delete scratch folders that this process wrote, by the order of writing.

    For long jobs: what a stage wrote is of no use once its result is stored.
    """
    gone, _CREATED[first:last] = _CREATED[first:last], []
    _delete(gone)


def _remove_created() -> None:
    """Delete the scratch folders this process wrote, and only those."""
    _delete(_CREATED)


def _delete(created: list[tuple[SparkSession, str]]) -> None:
    for spark, path in created:
        try:
            jvm = spark.sparkContext._jvm
            p = jvm.org.apache.hadoop.fs.Path(path)
            p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(p, True)
        except Exception:
            pass


atexit.register(_remove_created)


def own_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh scratch folder that is removed when this process exits."""
    path = new_scratch_folder(spark, purpose)
    _CREATED.append((spark, path))
    return path


def snapshot(df: DataFrame, spark: SparkSession, purpose: str) -> str:
    """Write ``df`` to a new folder under the shared scratch root; the folder
    is removed when this process exits."""
    path = new_scratch_folder(spark, purpose)
    df.write.mode("errorifexists").parquet(path)
    _CREATED.append((spark, path))
    return path
