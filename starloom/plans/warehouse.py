"""A warehouse of Parquet tables updated by whole runs, each made visible by one commit record.

Parquet has no UPDATE, MERGE or transactions, and overwriting a path that the same plan reads destroys it. So a run
never touches what earlier runs wrote: every attempt writes its tables into a folder of its own, and only then
appends one row to the commit log naming the folders that now make up each table. Readers follow the latest commit.
A stopped attempt leaves an orphan folder that no commit names, so it is never read, and a rerun starts again from
the last commit; the watermark is part of the commit, so it moves only after every write succeeded.

Dimension tables are replaced whole by a run; the fact and the quarantine are appended to, by adding the run's folder
to the list of folders that make them up. One writer at a time is assumed.

Layout under the warehouse root::

    _commits/                 one Parquet row per committed run (sequence, kind, watermark, manifest)
    runs/<seq>-<attempt>/<table>/   the Parquet files an attempt wrote
"""

from __future__ import annotations

import datetime as dt
import json
import uuid
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.functions.dates import literal

COMMIT_SCHEMA = T.StructType(
    [
        T.StructField("seq", T.IntegerType(), False),
        T.StructField("attempt", T.StringType(), False),
        T.StructField("kind", T.StringType(), False),
        T.StructField("watermark", T.DateType(), True),
        T.StructField("committed_at", T.TimestampNTZType(), False),
        T.StructField("manifest", T.StringType(), False),
    ]
)

def literal_rows(spark: SparkSession, schema: T.StructType, rows: list[tuple]) -> DataFrame:
    """A small DataFrame of literal rows, built on the JVM side as one array of structs (no Python worker)."""
    if not rows:
        return spark.range(0).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields])
    structs = [
        F.struct(*[literal(v, f.dataType).alias(f.name) for v, f in zip(row, schema.fields)]) for row in rows
    ]
    return spark.range(1).select(F.inline(F.array(*structs))).select(
        *[F.col(f.name).cast(f.dataType) for f in schema.fields]
    )


class WarehouseError(RuntimeError):
    """A load was refused: the warehouse is not in the state the load requires."""


@dataclass
class Commit:
    seq: int
    kind: str
    watermark: dt.date | None
    tables: dict[str, dict] = field(default_factory=dict)
    stats: dict = field(default_factory=dict)

    @classmethod
    def from_row(cls, row) -> Commit:
        manifest = json.loads(row["manifest"])
        return cls(row["seq"], row["kind"], row["watermark"], manifest["tables"], manifest.get("stats", {}))


class Warehouse:
    """Handle on a warehouse root; see the module notes for the layout and the commit protocol."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._log: list | None = None

    # -- reading -------------------------------------------------------------------------------------------------

    def _commit_log(self) -> list:
        """The commit records, read once per handle and refreshed by this handle's own commits."""
        if self._log is None:
            try:
                self._log = self.spark.read.schema(COMMIT_SCHEMA).parquet(f"{self.root}/_commits").collect()
            except AnalysisException as exc:
                if "PATH_NOT_FOUND" not in str(exc) and "Path does not exist" not in str(exc):
                    raise
                self._log = []
        return self._log

    def refresh(self) -> Warehouse:
        """Forget the cached commit log, to see commits made through other handles."""
        self._log = None
        return self

    def _read(self, schema: T.StructType, paths: list[str]) -> DataFrame:
        if not paths:
            return literal_rows(self.spark, schema, [])
        return self.spark.read.schema(schema).parquet(*paths)

    def latest(self, at: int | None = None) -> Commit | None:
        """The latest commit (or the one of run `at`), None for a warehouse never written."""
        rows = [r for r in self._commit_log() if at is None or r["seq"] <= at]
        if not rows:
            return None
        return Commit.from_row(max(rows, key=lambda r: r["seq"]))

    def history(self) -> list[Commit]:
        """Every commit, oldest first."""
        return [Commit.from_row(r) for r in sorted(self._commit_log(), key=lambda r: r["seq"])]

    def watermark(self) -> dt.date | None:
        commit = self.latest()
        return None if commit is None else commit.watermark

    def has(self, name: str) -> bool:
        commit = self.latest()
        return commit is not None and name in commit.tables

    def table(self, name: str, with_run: bool = False, at: int | None = None) -> DataFrame:
        """The committed state of a table, as of run `at` when given.

        With `with_run`, a `run` column tells which run wrote each row.
        """
        commit = self.latest(at)
        if commit is None or name not in commit.tables:
            raise WarehouseError(f"table {name!r} does not exist in {self.root}")
        entry = commit.tables[name]
        schema = T.StructType.fromJson(entry["schema"])
        parts = entry["parts"]
        if not with_run:
            return self._read(schema, [p["path"] for p in parts])
        if not parts:
            return self._read(schema, []).withColumn("run", F.lit(None).cast("int"))
        frames = [self._read(schema, [p["path"]]).withColumn("run", F.lit(p["run"])) for p in parts]
        out = frames[0]
        for frame in frames[1:]:
            out = out.unionByName(frame)
        return out

    def last_updated(self) -> DataFrame:
        """The watermark as a one-row table (no row when none is stored)."""
        value = self.watermark()
        schema = T.StructType([T.StructField("last_updated", T.DateType(), True)])
        return literal_rows(self.spark, schema, [] if value is None else [(value,)])

    # -- writing -------------------------------------------------------------------------------------------------

    def clone_into(self, root: str, at: int | None = None) -> Warehouse:
        """A new warehouse at `root` that starts from this one's state as of run `at`, sharing its files.

        Written files are never changed, so the clone only records a commit naming them; its own runs write to
        its own root.
        """
        source = self.latest(at)
        if source is None:
            raise WarehouseError(f"{self.root} has nothing to clone")
        clone = Warehouse(self.spark, root)
        if clone.latest() is not None:
            raise WarehouseError(f"{root} is not empty")
        run = clone.begin(source.kind, run=source.seq)
        run.tables = json.loads(json.dumps(source.tables))
        run.stats = json.loads(json.dumps(source.stats))
        run.commit(source.watermark)
        return clone

    def set_watermark(self, value: dt.date | None) -> None:
        """Commit a run that changes nothing but the watermark (e.g. to rewind it before reloading a window)."""
        self.begin("watermark").commit(value)

    def begin(self, kind: str, run: int | None = None) -> Run:
        """Start an attempt at the next run (or at run number `run`)."""
        latest = self.latest()
        seq = run if run is not None else (0 if latest is None else latest.seq + 1)
        return Run(self, seq, kind, dict(latest.tables) if latest else {}, dict(latest.stats) if latest else {})


class Run:
    """One attempt at a run: writes go to its own folder; `commit` makes them visible together."""

    def __init__(self, wh: Warehouse, seq: int, kind: str, tables: dict[str, dict], stats: dict | None = None):
        self.wh = wh
        self.stats = stats or {}
        self.seq = seq
        self.kind = kind
        self.attempt = uuid.uuid4().hex[:12]
        self.folder = f"{wh.root}/runs/{seq:06d}-{self.attempt}"
        self.tables = tables
        self.on_write: Callable[[str], None] | None = None
        self._written: dict[str, int] = {}

    def _write(self, name: str, df: DataFrame, sort_by: tuple[str, ...] = (), partition_by: tuple[str, ...] = ()) -> str:
        count = self._written.get(name, 0)
        self._written[name] = count + 1
        path = f"{self.folder}/{name}" if count == 0 else f"{self.folder}/{name}.{count}"
        writer = df.sortWithinPartitions(*sort_by) if sort_by else df
        writer.write.mode("errorifexists").partitionBy(*partition_by).parquet(path)
        if self.on_write is not None:
            self.on_write(name)
        return path

    def replace(self, name: str, df: DataFrame, sort_by: tuple[str, ...] = ()) -> DataFrame:
        """Write `df` as the new content of table `name`; returns the written table."""
        path = self._write(name, df, sort_by)
        self.tables[name] = {"schema": json.loads(df.schema.json()), "parts": [{"run": self.seq, "path": path}]}
        return self.wh.spark.read.schema(df.schema).parquet(path)

    def append(
        self, name: str, df: DataFrame, sort_by: tuple[str, ...] = (), run: int | None = None, partition_by: tuple[str, ...] = ()
    ) -> DataFrame:
        """Add the rows of `df` to table `name` (created when missing); returns the rows written.

        The rows count as written by this run, or by the earlier `run` that they complete. With `partition_by`, the
        last columns of `df`, rows are written in folders by these columns, and readers skip those they don't need.
        """
        path = self._write(name, df, sort_by, partition_by)
        entry = self.tables.get(name)
        parts = list(entry["parts"]) if entry else []
        parts.append({"run": self.seq if run is None else run, "path": path})
        self.tables[name] = {"schema": json.loads(df.schema.json()), "parts": parts}
        return self.wh.spark.read.schema(df.schema).parquet(path)

    def replace_part(self, name: str, run: int, df: DataFrame, sort_by: tuple[str, ...] = ()) -> DataFrame:
        """Write `df` in place of the rows that `run` wrote to table `name`; rows of other runs stay as they are."""
        entry = self.tables[name]
        others = [p for p in entry["parts"] if p["run"] != run]
        self.tables[name] = entry | {"parts": others}
        return self.append(name, df, sort_by, run)

    def append_rows(self, name: str, df: DataFrame) -> DataFrame:
        """`INSERT ... SELECT` into named columns: `df` is aligned to the table's columns by name, columns it lacks
        become NULL, and the rows are appended."""
        schema = T.StructType.fromJson(self.tables[name]["schema"])
        present = set(df.columns)
        extra = present - set(schema.fieldNames())
        if extra:
            raise WarehouseError(f"{name} has no column(s) {sorted(extra)}")
        aligned = df.select(
            *[
                (F.col(f.name) if f.name in present else F.lit(None)).cast(f.dataType).alias(f.name)
                for f in schema.fields
            ]
        )
        return self.append(name, aligned)

    def empty(self, name: str, schema: T.StructType) -> None:
        """Make table `name` an empty table of the given schema: a manifest entry without files (earlier folders
        stay on disk, unreferenced)."""
        self.tables[name] = {"schema": json.loads(schema.json()), "parts": []}

    def table(self, name: str, run: int | None = None) -> DataFrame:
        """A table as this attempt sees it: its own writes, or the last committed state; of one `run` if given."""
        entry = self.tables[name]
        paths = [p["path"] for p in entry["parts"] if run is None or p["run"] == run]
        return self.wh._read(T.StructType.fromJson(entry["schema"]), paths)

    def commit(self, watermark: dt.date | None) -> None:
        """Append the commit record; this single small write makes the run visible."""
        row = (
            self.seq,
            self.attempt,
            self.kind,
            watermark,
            dt.datetime.now().replace(microsecond=0),
            json.dumps({"tables": self.tables, "stats": self.stats}),
        )
        literal_rows(self.wh.spark, COMMIT_SCHEMA, [row]).write.mode("append").parquet(f"{self.wh.root}/_commits")
        self.wh.refresh()
