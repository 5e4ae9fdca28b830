"""The lake: published current copies, per-term archives, staged changes and cursors.

Layout under a lake root::

    <root>/<table>/current/<run_id>/             whole copies, bucketed by key
    <root>/<table>/changes/<run_id>/             change rows that are newer than a whole copy
    <root>/<table>/archive/<term_tag>/<run_id>/  copies written as an archive alone
    <root>/<table>/staged/<run_id>/              staged selections
    <root>/_manifest/                            log of everything published
    <root>/cursors/                              sync cursors

A published copy is a whole copy, or one with layers of change rows on top that are merged
when it is read. Adding a layer writes the new rows alone; ``compact`` makes the copy whole
again. A layer may hold many batches: a copy is published after each, in name order, which has
the layer's rows ``through`` that batch. Every write goes to a folder no earlier run used and is recorded in the manifest only
after it succeeds; a folder is never written again, so an archive may simply name the copy it
was published as. Readers see the old copy or the new one, whole, and a failed run is simply
repeated. Records of the two logs have a folder each, so that several jobs may publish at once.

``expire`` removes the folders that this object has written itself and that no current copy or
archive needs any more. Those of earlier runs stay until a retention job removes them.
"""

from __future__ import annotations

import datetime as dt
import time
import uuid
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from termlake.columns import BATCH, KEY
from termlake.operators.merge import merge_bucketed
from termlake.sources.bucketed import columns_ddl, read_bucketed, write_bucketed

MANIFEST_SCHEMA = (
    "run_id bigint, table_name string, kind string, term_tag string, path string, "
    "columns string, buckets int, layers array<string>, written_at timestamp, through string"
)
CURSOR_SCHEMA = (
    "run_id bigint, table_name string, term_tag string, last_seen timestamp, current_path string"
)

CURRENT = "current"
ARCHIVE = "archive"
STAGED = "staged"


def new_run_id() -> int:
    """A run id that grows with wall-clock time (microseconds since the epoch)."""
    return time.time_ns() // 1000


@dataclass(frozen=True)
class Copy:
    """A published copy of a table: a folder of whole rows, and folders of newer changes.

    ``through`` is the last batch it has of its newest layer, null if it has them all. ``rows``
    is the number of rows written to publish it, if it was published just now.
    """

    path: str
    columns: str
    buckets: int | None = None
    layers: tuple[str, ...] = ()
    rows: int | None = None
    through: str | None = None

    @property
    def newest_path(self) -> str:
        """The folder written last, which tells the copy from earlier ones."""
        return self.layers[-1] if self.layers else self.path


@dataclass
class Lake:
    """The copies under ``root``. New whole copies get ``buckets`` buckets, by default as many
    as a shuffle has partitions; later merges keep them."""

    spark: SparkSession
    root: str
    buckets: int | None = None
    _written: set[str] = field(default_factory=set, init=False, repr=False)

    def __post_init__(self) -> None:
        self.root = self.root.rstrip("/")

    # -- control tables ---------------------------------------------------------------

    def _read_or_empty(self, path: str, schema: str) -> DataFrame:
        files, place = self._folder(path)
        if not files.exists(place):  # a lake with no such table yet
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).option("recursiveFileLookup", "true").parquet(path)

    def _folder(self, path: str):
        """The file system that holds a folder, and the folder's place in it."""
        place = self.spark._jvm.org.apache.hadoop.fs.Path(path)
        return place.getFileSystem(self.spark._jsparkSession.sessionState().newHadoopConf()), place

    def manifest(self) -> DataFrame:
        return self._read_or_empty(f"{self.root}/_manifest", MANIFEST_SCHEMA)

    def cursors(self) -> DataFrame:
        return self._read_or_empty(f"{self.root}/cursors", CURSOR_SCHEMA)

    def _record(self, run_id: int, table: str, kind: str, term_tag: str | None, copy: Copy) -> None:
        now = dt.datetime.now(dt.timezone.utc)
        row = [(run_id, table, kind, term_tag, copy.path, copy.columns, copy.buckets, list(copy.layers), now, copy.through)]
        self.spark.createDataFrame(row, MANIFEST_SCHEMA).coalesce(1).write.parquet(
            f"{self.root}/_manifest/{run_id}-{uuid.uuid4().hex}"
        )

    def append_cursors(self, rows: DataFrame) -> None:
        """Append cursor rows (``CURSOR_SCHEMA`` columns); the last step of a sync."""
        rows.select(*[c.split()[0] for c in CURSOR_SCHEMA.split(", ")]).coalesce(1).write.parquet(
            f"{self.root}/cursors/{uuid.uuid4().hex}"
        )

    def append_cursor(self, run_id: int, table: str, term_tag: str | None, last_seen: dt.datetime | None, copy: Copy) -> None:
        row = [(run_id, table, term_tag, last_seen, copy.newest_path)]
        self.append_cursors(self.spark.createDataFrame(row, CURSOR_SCHEMA))

    def _record_steps(self, run_id: int, table: str, term_tag: str | None, last_seen: dt.datetime | None, copy: Copy, last: str) -> None:
        """Log the copies after each batch of the newest layer but the ``last`` one, as current
        copies, the term's archives and cursors."""
        layer = self.spark.read.parquet(copy.newest_path)
        steps = layer.where(F.col(BATCH) < last).select(F.col(BATCH).alias("through")).distinct()
        kinds = [(CURRENT, None)] + ([(ARCHIVE, term_tag)] if term_tag is not None else [])
        row = [(run_id, table, k, t, copy.path, copy.columns, copy.buckets, list(copy.layers), dt.datetime.now(dt.timezone.utc), None) for k, t in kinds]
        published = self.spark.createDataFrame(row, MANIFEST_SCHEMA).drop("through").crossJoin(steps)
        published.coalesce(1).write.parquet(f"{self.root}/_manifest/{run_id}-{uuid.uuid4().hex}")
        cursor = self.spark.createDataFrame([(run_id, table, term_tag, last_seen, copy.newest_path)], CURSOR_SCHEMA)
        self.append_cursors(cursor.crossJoin(steps).withColumn("current_path", F.concat_ws("#", "current_path", "through")))

    def seed_cursors(self, cursors: DataFrame) -> None:
        """Start this lake's cursor table from an existing control table."""
        self.append_cursors(cursors.dropDuplicates())

    def latest(self, table: str, kind: str, term_tag: str | None = None) -> Copy | None:
        """The copy of this kind published last, for one term or for any."""
        m = self.manifest().where((F.col("table_name") == table) & (F.col("kind") == kind))
        if term_tag is not None:
            m = m.where(F.col("term_tag") == term_tag)
        row = m.orderBy(F.col("run_id").desc(), F.col("through").desc_nulls_first(), F.col("written_at").desc()).first()
        return _copy_of(row) if row else None

    # -- copies -----------------------------------------------------------------------

    def new_buckets(self) -> int:
        """How many buckets a new whole copy gets."""
        return self.buckets or int(self.spark.conf.get("spark.sql.shuffle.partitions"))

    def _write(self, df: DataFrame, path: str, placed_in: int | None = None) -> Copy:
        """Write a whole copy. ``placed_in`` says that the rows lie in that many partitions by
        hash of their key already, as those of ``merged`` do."""
        seen = Observation()
        if KEY in df.columns:
            buckets = placed_in or self.new_buckets()
            rows = df if placed_in else df.repartition(buckets, KEY)
            write_bucketed(rows.observe(seen, F.count(F.lit(1)).alias("rows")), path, KEY, buckets)
        else:
            buckets = None
            df.observe(seen, F.count(F.lit(1)).alias("rows")).write.parquet(path)
        self._written.add(path)
        return Copy(path, columns_ddl(df), buckets, rows=seen.get["rows"])

    def read(self, copy: Copy) -> DataFrame:
        """The rows of a published copy, its layers merged in."""
        if copy.buckets is None:
            return self.spark.read.schema(copy.columns).parquet(copy.path)
        base = read_bucketed(self.spark, copy.path, copy.columns, KEY, copy.buckets)
        if not copy.layers:
            return base
        if copy.through is None:
            changes = self.spark.read.option("mergeSchema", "true").parquet(*copy.layers)
        else:
            changes = self.spark.read.parquet(copy.newest_path).where(F.col(BATCH) <= copy.through)
            if older := copy.layers[:-1]:
                older = self.spark.read.option("mergeSchema", "true").parquet(*older)
                changes = older.unionByName(changes, allowMissingColumns=True)
        return merge_bucketed(base, changes, copy.buckets)

    def write_current(self, df: DataFrame, table: str, run_id: int, placed_in: int | None = None) -> Copy:
        """Publish ``df`` as the table's current copy in a new folder."""
        copy = self._write(df, f"{self.root}/{table}/{CURRENT}/{run_id}", placed_in)
        self._record(run_id, table, CURRENT, None, copy)
        return copy

    def read_current(self, table: str) -> DataFrame | None:
        copy = self.latest(table, CURRENT)
        return self.read(copy) if copy else None

    def add_changes(
        self, changes: DataFrame, table: str, run_id: int, term_tag: str | None = None, last_seen: dt.datetime | None = None
    ) -> Copy:
        """Publish the current copy with ``changes`` on top, writing these rows alone.

        A copy is published after each of their batches in name order, also as the archive of the
        term given, and has a cursor row. The last one has all rows and is returned. Rows that the
        copy has already do no harm.
        """
        current = self.latest(table, CURRENT)
        if current is None or current.buckets is None:
            raise ValueError(f"{table} has no current copy to add changes to")
        path, seen = f"{self.root}/{table}/changes/{run_id}", Observation()
        changes.observe(seen, F.count(F.lit(1)).alias("rows"), F.max(BATCH).alias("last")).write.parquet(path)
        self._written.add(path)
        copy = replace(current, layers=(*current.layers, path), rows=seen.get["rows"])
        if seen.get["last"] is not None:
            self._record_steps(run_id, table, term_tag, last_seen, copy, seen.get["last"])
        self._record(run_id, table, CURRENT, None, copy)
        if term_tag is not None:
            self.archive_published(copy, table, term_tag, run_id)
        self.append_cursor(run_id, table, term_tag, last_seen, copy)
        return copy

    def compact(self, table: str, run_id: int) -> Copy | None:
        """Write the current copy as a whole one; its rows stay the same."""
        current = self.latest(table, CURRENT)
        if current is None or not current.layers:
            return current
        return self.write_current(self.read(current), table, run_id, current.buckets)

    def archive(self, df: DataFrame, table: str, term_tag: str, run_id: int, overwrite: bool = True) -> bool:
        """Create or refresh one term's archive; other terms are untouched.

        Without ``overwrite`` an existing archive is kept and ``False`` returned. With it,
        the rows given (even none) become the term's archive.
        """
        if not overwrite and self.latest(table, ARCHIVE, term_tag) is not None:
            return False
        copy = self._write(df, f"{self.root}/{table}/{ARCHIVE}/{term_tag}/{run_id}")
        self._record(run_id, table, ARCHIVE, term_tag, copy)
        return True

    def archive_published(self, copy: Copy, table: str, term_tag: str, run_id: int) -> None:
        """Make an already published copy the term's archive, without writing it again: a sync's
        new current copy is also the term's archive as of that run."""
        self._record(run_id, table, ARCHIVE, term_tag, copy)

    def _newest(self, *groups: str) -> DataFrame:
        """The manifest's newest row for each group."""
        newest = F.max_by(F.struct("*"), F.struct("run_id", F.col("through").isNull(), "through", "written_at"))
        return self.manifest().groupBy(*groups).agg(newest.alias("row")).select("row.*")

    def read_archive(self, table: str, term_tag: str | None = None) -> DataFrame | None:
        """The latest copy of each archived term (or of one), with its ``term_tag``."""
        m = self._newest("table_name", "kind", "term_tag").where((F.col("table_name") == table) & (F.col("kind") == ARCHIVE))
        if term_tag is not None:
            m = m.where(F.col("term_tag") == term_tag)
        rows = m.orderBy("term_tag").collect()  # one row per archived term
        frames = [self.read(_copy_of(r)).withColumn("term_tag", F.lit(r["term_tag"])) for r in rows]
        if not frames:
            return None
        out = frames[0]
        for f in frames[1:]:
            out = out.unionByName(f, allowMissingColumns=True)
        return out

    def stage(self, df: DataFrame, table: str, run_id: int) -> Copy:
        """Make ``df`` the table's staged change selection, replacing the previous one."""
        path, seen = f"{self.root}/{table}/{STAGED}/{run_id}", Observation()
        df.observe(seen, F.count(F.lit(1)).alias("rows")).write.parquet(path)
        self._written.add(path)
        copy = Copy(path, columns_ddl(df), rows=seen.get["rows"])
        self._record(run_id, table, STAGED, None, copy)
        return copy

    def read_staged(self, table: str) -> DataFrame | None:
        copy = self.latest(table, STAGED)
        return self.read(copy) if copy else None

    def expire(self) -> list[str]:
        """Remove folders that nothing needs any more, and say which.

        Needed are those of each table's newest current copy and staged selection, and of every
        term's newest archive. Only folders written through this object are removed. Run it
        when no one reads an older copy.
        """
        needed = self._newest("table_name", "kind", "term_tag").select(F.explode(F.concat(F.array("path"), "layers")).alias("path"))
        kept = {r["path"] for r in needed.distinct().collect()}  # a few for each table and term
        gone = sorted(self._written - kept)
        for path in gone:
            files, place = self._folder(path)
            files.delete(place, True)
            self._written.discard(path)
        return gone


def _copy_of(row) -> Copy:
    return Copy(row["path"], row["columns"], row["buckets"], tuple(row["layers"]), through=row["through"])
