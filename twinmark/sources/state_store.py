"""Suggestion state kept as one folder per run, published atomically per run.

No transactional table format is assumed, so two tables are made consistent
by a publish protocol::

    root/members/run_id=<r>/attempt=<a>/   member rows of run r (plus the title)
    root/headers/run_id=<r>/attempt=<a>/   header rows of run r (new headers and
                                           new versions of reused headers)
    root/<table>/run_id=<r>/attempt=<a>/   further tables that a caller keeps per run
    root/runs/run_id=<r>/attempt=<a>/      one row describing run r
    root/versions/<n>                      names the attempt that made version n of the
                                           state, written last

Every write attempt goes to a fresh ``attempt`` folder and nothing is ever
overwritten or deleted. A run counts only once a version names its attempt, so a
crash between the writes leaves no partial or doubled rows visible, and a retry
simply writes a new attempt. A published run is never written again. Readers list
the published runs (one small row per run) and read exactly those attempt folders.

A run builds on the version it has read and publishes the next one. That file can
be created once only: of two runs started on the same state, which would give out
the same header ids, the second fails with :class:`StateChanged` and can be
started again.

Existing tables (for example the operational ``product_duplicates`` and
``product_duplicate_lists``) can be attached as a read-only base that all
runs build on.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from twinmark import session
from twinmark.sources import schemas

RUNS_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.LongType(), False),
        T.StructField("attempt", T.StringType(), False),
        T.StructField("run_date", T.DateType(), True),
        T.StructField("run_ts", T.TimestampNTZType(), True),
        T.StructField("mode", T.StringType(), True),
        T.StructField("headers", T.LongType(), True),
        T.StructField("members", T.LongType(), True),
        T.StructField("published_at", T.TimestampType(), True),
    ]
)


def new_attempt() -> str:
    """A fresh attempt name; the letter prefix keeps partition inference from reading it as a number."""
    return "a" + uuid.uuid4().hex[:16]


def run_id_for(run_date: dt.date, bootstrap: bool = False) -> int:
    """Run id ``yyyymmdd1`` of a daily run, ``yyyymmdd0`` of a bootstrap: a date has one run of each kind."""
    return int(f"{run_date:%Y%m%d}{0 if bootstrap else 1}")


def run_date_of(run_id: str) -> Column:
    """Date of the run that a run-id column names."""
    return F.to_date(F.substring(F.col(run_id).cast("string"), 1, 8), "yyyyMMdd")


class StateChanged(RuntimeError):
    """Another run was published since this one read the state."""


class SuggestionStore:
    """Headers and members as published run folders over an optional read-only base."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        base_headers: DataFrame | None = None,
        base_members: DataFrame | None = None,
    ) -> None:
        self.spark = spark
        self.root = root.rstrip("/")
        self.base_headers = base_headers
        self.base_members = base_members
        self._published: dict[int, str] | None = None
        self._version = 0

    def _path(self, table: str, run_id: int | None = None, attempt: str | None = None) -> str:
        base = f"{self.root}/{table}"
        if run_id is None:
            return base
        return f"{base}/run_id={run_id}" if attempt is None else f"{base}/run_id={run_id}/attempt={attempt}"

    def _versions(self) -> dict[int, str]:
        """Version -> attempt that made it; one line per run reaches the Spark driver."""
        numbers = [n for n in session.folder_names(self.spark, self._path("versions")) if n.isdigit()]
        if not numbers:
            return {}
        lines = self.spark.read.text([f"{self._path('versions')}/{n}" for n in numbers]).collect()
        return {int(version): attempt for version, attempt in (line[0].split() for line in lines)}

    def _written_runs(self) -> DataFrame:
        if not session.path_exists(self.spark, self._path("runs")):
            return self.spark.createDataFrame([], RUNS_SCHEMA)
        return self.spark.read.schema(RUNS_SCHEMA).parquet(self._path("runs"))

    def runs(self) -> DataFrame:
        """Published runs, one row each."""
        return self._written_runs().where(F.col("attempt").isin(list(self._versions().values())))

    def published_attempts(self) -> dict[int, str]:
        """Published run id -> its attempt; one small row per run reaches the Spark driver.

        Kept until this store publishes a run or finds that another one has.
        """
        if self._published is None:
            versions = self._versions()
            rows = self._written_runs().select("run_id", "attempt").collect()
            made = set(versions.values())
            self._version = max(versions, default=0)
            self._published = {r["run_id"]: r["attempt"] for r in rows if r["attempt"] in made}
        return dict(self._published)

    def published_run_ids(self) -> list[int]:
        """Ids of published runs in order."""
        return sorted(self.published_attempts())

    def is_published(self, run_id: int) -> bool:
        return run_id in self.published_run_ids()

    def _read_runs(self, table: str, schema: T.StructType, run_ids: list[int]) -> DataFrame:
        with_run = T.StructType(list(schema.fields) + [T.StructField("run_id", T.LongType(), True)])
        if not run_ids:
            return self.spark.createDataFrame([], with_run)
        attempts = self.published_attempts()
        paths = [self._path(table, r, attempts[r]) for r in run_ids]
        return (
            self.spark.read.schema(schema)
            .option("basePath", self._path(table))
            .parquet(*paths)
            .select(*schema.fieldNames(), F.col("run_id").cast("long"))
        )

    def _run_ids(self, upto_run: int | None) -> list[int]:
        ids = self.published_run_ids()
        return ids if upto_run is None else [r for r in ids if r <= upto_run]

    def headers(self, upto_run: int | None = None) -> DataFrame:
        """Headers: base plus published runs (up to ``upto_run``), the newest version of each id."""
        runs = self._read_runs("headers", schemas.HEADERS, self._run_ids(upto_run))
        rows = runs
        if self.base_headers is not None:
            base = self.base_headers.select(*schemas.HEADER_COLUMNS, F.lit(-1).cast("long").alias("run_id"))
            rows = base.unionByName(runs)
        others = [c for c in schemas.HEADER_COLUMNS if c != "id"]
        newest = F.max_by(F.struct(*others), F.col("run_id"))
        # The id is the grouping key, so that a search for the last id shuffles nothing else.
        return rows.groupBy("id").agg(newest.alias("_h")).select("id", "_h.*")

    def members(self, upto_run: int | None = None) -> DataFrame:
        """Members: base rows plus every published run's rows up to ``upto_run`` (a bag)."""
        runs = self._read_runs("members", schemas.MEMBERS, self._run_ids(upto_run)).drop("run_id")
        if self.base_members is None:
            return runs
        return self.base_members.select(*schemas.MEMBER_COLUMNS).unionByName(runs)

    def published_members(self) -> DataFrame:
        """Member rows of every published run, with their title and run id."""
        schema = T.StructType(list(schemas.MEMBERS.fields) + [T.StructField("title", T.StringType(), True)])
        return self._read_runs("members", schema, self.published_run_ids())

    def run_headers(self, run_id: int) -> DataFrame:
        return self._read_runs("headers", schemas.HEADERS, [run_id])

    def run_members(self, run_id: int) -> DataFrame:
        """Member rows of one published run, with their title."""
        schema = T.StructType(list(schemas.MEMBERS.fields) + [T.StructField("title", T.StringType(), True)])
        return self._read_runs("members", schema, [run_id])

    def keeps(self, table: str, run_ids: list[int]) -> bool:
        """Whether all of ``run_ids`` have published rows in a further ``table``."""
        names = set(session.folder_names(self.spark, self._path(table)))
        return all(f"run_id={r}" in names for r in run_ids)

    def kept(self, table: str, schema: str, run_ids: list[int] | None = None) -> DataFrame:
        """Rows of a further ``table`` that published runs keep."""
        chosen = self.published_run_ids() if run_ids is None else run_ids
        return self._read_runs(table, T.StructType.fromDDL(schema), chosen).drop("run_id")

    def write_run(
        self,
        run_id: int,
        headers: DataFrame,
        members: DataFrame,
        run_date: dt.date | None = None,
        run_ts: dt.datetime | None = None,
        mode: str = "append",
        further: Callable[[DataFrame], dict[str, DataFrame]] | None = None,
    ) -> bool:
        """Write and publish one run; returns False when it was already published.

        ``members`` carries the member columns plus ``title``. Members are written
        first, headers next and the version last, all into a fresh attempt
        folder; the output of a failed attempt is never read. ``further`` gets the
        members as written and names more tables to publish with the run.
        """
        if self.is_published(run_id):
            return False
        attempt = new_attempt()
        # Row counts are observed while the rows are written, not by a second pass.
        member_obs = Observation(f"members-{run_id}-{attempt}")
        header_obs = Observation(f"headers-{run_id}-{attempt}")
        counted = F.count(F.lit(1)).alias("rows")
        members.select(*schemas.MEMBER_COLUMNS, "title").observe(member_obs, counted).write.parquet(
            self._path("members", run_id, attempt)
        )
        headers.select(*schemas.HEADER_COLUMNS).observe(header_obs, counted).write.parquet(
            self._path("headers", run_id, attempt)
        )
        if further:
            written = self.spark.read.schema(schemas.MEMBERS).parquet(self._path("members", run_id, attempt))
            for table, rows in further(written).items():
                rows.write.parquet(self._path(table, run_id, attempt))
        described = self.spark.createDataFrame(
            [(run_date, run_ts, mode, header_obs.get["rows"], member_obs.get["rows"])],
            "run_date date, run_ts timestamp_ntz, mode string, headers long, members long",
        ).withColumn("published_at", F.current_timestamp())
        described.coalesce(1).write.parquet(self._path("runs", run_id, attempt))
        version, self._published = self._version + 1, None
        if not session.publish_text(self.spark, f"{self._path('versions')}/{version:09d}", f"{version} {attempt}"):
            raise StateChanged(f"version {version} of {self.root} was published while run {run_id} was at work; start it again")
        return True
