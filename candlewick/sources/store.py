"""Tables over plain Parquet folders, with one log of commits for all tables of a store.

A store is a folder, and a table is a folder in it. Every write goes to a new folder of its own, and a commit
record then says at once which folders every table consists of. So what a run writes to several tables becomes
visible together or not at all; what a run leaves behind that died before its commit is never read; and a run
whose name is in the log already writes nothing.

* an append adds a folder to a table, a replace puts one in the place of all others;
* after ``MERGE_AT`` small appends to a table they are merged into one larger folder, and so on, so that readers
  open a bounded number of folders however many runs there were. Runs may go on writing meanwhile: a merge takes
  the place of exactly the folders that it read, and is given up if another merge was faster;
* the log is kept in chapters. Each begins with the state at its start, so a reader looks at one chapter only.

Nothing is ever deleted or overwritten, so readers of an earlier state are not disturbed.
"""

from __future__ import annotations

import json
import os
import uuid

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

COMMITS = "_commits"
CHAPTER = 50
MERGE_AT = 50
FILE_BYTES = 256 * 2**20


def append(df: DataFrame, path: str, by: tuple[str, ...] = ()) -> None:
    """Add files to a plain folder that no store keeps, in a subfolder for each value of the columns ``by``.

    Rows are dealt out by these columns first, large groups to several tasks, so that files are few and of even size.
    """
    (df.hint("rebalance", *by) if by else df).write.mode("append").partitionBy(*by).parquet(path)


def _path(spark: SparkSession, path: str):
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _path(spark, path)
    return bool(fs.exists(hpath))


def _names(spark: SparkSession, folder: str) -> list[str]:
    fs, hpath = _path(spark, folder)
    return sorted(st.getPath().getName() for st in fs.listStatus(hpath)) if fs.exists(hpath) else []


def _read_json(spark: SparkSession, path: str) -> dict:
    fs, hpath = _path(spark, path)
    stream = fs.open(hpath)
    try:
        return json.loads(spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
    finally:
        stream.close()


def _publish_json(spark: SparkSession, path: str, content: dict) -> bool:
    """Make a file appear whole under its name; False if there is one already."""
    fs, target = _path(spark, path)
    written = _path(spark, f"{os.path.dirname(path)}/.{uuid.uuid4().hex}")[1]
    stream = fs.create(written)
    stream.write(bytearray(json.dumps(content).encode()))
    stream.close()
    context, jvm = spark.sparkContext, spark.sparkContext._jvm
    rename = getattr(jvm.org.apache.hadoop.fs, "Options$Rename")
    options = context._gateway.new_array(rename, 1)
    options[0] = rename.NONE
    written, target = fs.makeQualified(written), fs.makeQualified(target)
    try:
        jvm.org.apache.hadoop.fs.FileContext.getFileContext(target.toUri(), context._jsc.hadoopConfiguration()).rename(written, target, options)
        return True
    except Py4JJavaError as error:
        fs.delete(written, False)
        if "FileAlreadyExists" in str(error.java_exception):
            return False
        raise


def _apply(state: dict, change: dict) -> None:
    """``change`` holds for each table the folders taken ``out`` (null: all), those put ``in`` with their level, and the ``run``."""
    for table, c in change.items():
        now = state.setdefault(table, {"folders": {}, "runs": {}})
        now["folders"] = {f: level for f, level in now["folders"].items() if c["out"] is not None and f not in c["out"]} | c["in"]
        if c["run"] is not None:
            now["runs"][c["run"]] = 1


def _state(spark: SparkSession, store_dir: str) -> tuple[int, dict]:
    """Number of commits so far, and for every table its folders and the runs that wrote to it."""
    log = f"{store_dir}/{COMMITS}"
    for chapter in reversed([n for n in _names(spark, log) if n.isdigit()]):
        names = _names(spark, f"{log}/{chapter}")
        if "start.json" in names:
            state = _read_json(spark, f"{log}/{chapter}/start.json")
            commits = [n for n in names if n[:-5].isdigit()]
            for name in commits:
                _apply(state, _read_json(spark, f"{log}/{chapter}/{name}"))
            return int(chapter) * CHAPTER + len(commits), state
    return 0, {}


def _publish(spark: SparkSession, store_dir: str, change: dict) -> bool:
    """Commit a change after all others; False if its run is in the log or a folder it takes out is gone."""
    while True:
        number, state = _state(spark, store_dir)
        for table, c in change.items():
            now = state.get(table, {"folders": {}, "runs": {}})
            if c["run"] in now["runs"] or not set(c["out"] or []) <= set(now["folders"]):
                return False
        chapter = f"{store_dir}/{COMMITS}/{number // CHAPTER:08d}"
        if number % CHAPTER == 0:
            _publish_json(spark, f"{chapter}/start.json", state)
        if _publish_json(spark, f"{chapter}/{number % CHAPTER:04d}.json", change):
            return True


def _write(df: DataFrame, store_dir: str, table: str) -> str:
    folder = uuid.uuid4().hex
    df.write.mode("errorifexists").parquet(f"{store_dir}/{table}/{folder}")
    return folder


def _place(root: str) -> tuple[str, str]:
    """Store and table name of a table's path."""
    return tuple(root.rstrip("/").rsplit("/", 1))


def commit(spark: SparkSession, store_dir: str, run: str | None, appended: dict[str, DataFrame], replaced: dict[str, DataFrame] | None = None) -> bool:
    """Append to some tables and replace others, all at once; returns False, and changes nothing, if ``run`` has written before."""
    store_dir = store_dir.rstrip("/")
    tables = {**appended, **(replaced or {})}
    state = _state(spark, store_dir)[1]
    if any(run in state.get(t, {"runs": {}})["runs"] for t in tables):
        return False
    change = {t: {"run": run, "out": [] if t in appended else None, "in": {_write(df, store_dir, t): 0}} for t, df in tables.items()}
    if not _publish(spark, store_dir, change):
        return False
    for table in appended:
        merge_small(spark, store_dir, table)
    return True


def replace(df: DataFrame, root: str) -> None:
    """Make ``df`` the table at ``root``."""
    store_dir, table = _place(root)
    commit(df.sparkSession, store_dir, None, {}, {table: df})


def write_batch(df: DataFrame, root: str, run: str) -> bool:
    """Append ``df`` to the table at ``root`` unless ``run`` has written to it before. Returns whether it wrote."""
    store_dir, table = _place(root)
    return commit(df.sparkSession, store_dir, run, {table: df})


def batch_committed(spark: SparkSession, root: str, run: str) -> bool:
    """True once the run has written to the table, also if its rows have been merged with others since."""
    store_dir, table = _place(root)
    return run in _state(spark, store_dir)[1].get(table, {"runs": {}})["runs"]


def folders(spark: SparkSession, root: str) -> dict[str, int]:
    """The folders that a table consists of now, each with its level: how often its rows were merged."""
    store_dir, table = _place(root)
    return _state(spark, store_dir)[1].get(table, {"folders": {}})["folders"]


def read_folders(spark: SparkSession, root: str, names, schema=None) -> DataFrame:
    paths = [f"{root.rstrip('/')}/{n}" for n in names]
    if not paths:
        return spark.createDataFrame([], schema)
    return (spark.read if schema is None else spark.read.schema(schema)).parquet(*paths)


def read_log(spark: SparkSession, root: str, schema) -> DataFrame:
    """The rows of a table as it stands; an empty frame before the first commit."""
    return read_folders(spark, root, folders(spark, root), schema)


#: A replaced table is read in the same way.
read_latest = read_log


def tables(spark: SparkSession, store_dir: str) -> list[str]:
    """Names of the tables that the store's commits know."""
    return sorted(_state(spark, store_dir.rstrip("/"))[1])


def swap(df: DataFrame, root: str, names: list[str], level: int) -> bool:
    """Put ``df`` in the place of these folders of a table; False, and no change, if one of them is gone by then."""
    store_dir, table = _place(root)
    return _publish(df.sparkSession, store_dir, {table: {"run": None, "out": list(names), "in": {_write(df, store_dir, table): level}}})


def merge(spark: SparkSession, root: str, names: list[str], level: int) -> bool:
    """Merge these folders of a table into one, with as few files as their size needs."""
    size = sum(_path(spark, f"{root}/{n}")[0].getContentSummary(_path(spark, f"{root}/{n}")[1]).getLength() for n in names)
    return swap(read_folders(spark, root, names).coalesce(1 + size // FILE_BYTES), root, names, level)


def merge_small(spark: SparkSession, store_dir: str, table: str) -> None:
    """Merge folders of the same level once there are ``MERGE_AT`` of them."""
    root, level = f"{store_dir}/{table}", 0
    while len(names := [f for f, at in folders(spark, root).items() if at == level]) >= MERGE_AT:
        merge(spark, root, names, level + 1)
        level += 1
