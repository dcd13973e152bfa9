"""Warehouse directory where the tables and run records of all accounts are published.

    <folder>/version=00000001-<token>/
        resource=<name>/
            files=parquet-<codec>/           rows for all accounts published by this run
            files=csv-none/account_id=<id>/  uncompressed CSV files for one account
        report/                              outcome of each feed
        entries/                             segments and run record for each published table
    <folder>/_commits/00000001               commit marker, written last; makes the version visible

Accounts share Parquet files, so the file count scales with data volume. CSV files are edited by
hand, so they are partitioned by account to keep corruption from affecting other accounts. A table
that a run does not publish keeps its previous entry and is unchanged.
"""

import logging
from collections.abc import Sequence
from datetime import UTC, datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.errors import MissingTableError
from tidemark.functions.barrier import projection_barrier
from tidemark.operators.latest import get_max_row_per_key
from tidemark.operators.merge import conform_to_schema
from tidemark.operators.ordering import (
    sort_with_sequence,
    watermark_order,
    with_row_number,
)
from tidemark.plans.run_records import TABLE_KEY, find_first_free_run_id
from tidemark.reporting import log_findings
from tidemark.schema import Resource
from tidemark.session import (
    checkpoint,
    run_concurrently,
    create_empty_df,
    new_scratch_path,
    stage,
)
from tidemark.sources.csv_state import (
    assemble_csv_records,
    with_file_position,
    parse_csv_rows,
)
from tidemark.sources.tables import RUN_LOG_SCHEMA, Tables
from tidemark.storage.formats import (
    CSV,
    FORMATS,
    NO_CODEC,
    PARQUET,
    WRITABLE_CODECS,
    FileFormat,
    create_reader,
)
from tidemark.storage.segments import (
    ROW_IDS_PER_RUN,
    SEGMENTS_TYPE,
    is_live,
    empty_segments,
    segments_overlapping_window,
    segments_after_write,
)
from tidemark.storage.table_files import write_table_files
from tidemark.storage.versions import Version, Versions
from tidemark.version import __version__

logger = logging.getLogger(__name__)

# Columns that `Run.write` uses to route each row to a file format and codec.
FORMAT_COLUMNS = ("output_format", "compression")
# Metadata of a published table: its segments, row count and an upper bound on its row ids.
LOCATION_COLUMNS = ("segments", "stored_rows", "last_row_id")

_ENTRY_SCHEMA = f"""
    {RUN_LOG_SCHEMA}, pull_id bigint, commit_number bigint,
    segments {SEGMENTS_TYPE}, stored_rows bigint, last_row_id bigint
"""
_QUARANTINE_SUFFIX = "-set-aside"


class Warehouse:
    """Published tables and run records, optionally layered over a data folder's `initial` ones.

    The initial tables are read-only. The first run that publishes a feed migrates its rows.
    """

    def __init__(self, spark: SparkSession, folder: str, initial: Tables | None = None):
        self.spark = spark
        self.versions = Versions(spark, folder)
        self.initial = initial
        self._typed_csv: dict[str, DataFrame] = {}

    @classmethod
    def on_top_of(cls, initial: Tables, folder: str | None = None) -> "Warehouse":
        """Create a warehouse over the `initial` tables. `folder` defaults to a new scratch path."""
        return cls(
            initial.spark,
            folder or new_scratch_path(initial.spark, "warehouse"),
            initial,
        )

    def begin(self, label: str = "") -> "Run":
        """Start a run. Call this before reading any state that the run depends on."""
        return Run(self, self.versions.begin(label=label))

    def has_run(self, label: str) -> bool:
        """Return whether a run with this label has been committed."""
        return any(
            version.token.endswith(label) for version in self.versions.committed()
        )

    def run_log(self) -> DataFrame:
        """Return active run records. Those written here also have `pull_id` and `commit_number`."""
        if not self.has_run(_QUARANTINE_SUFFIX):
            return self.all_run_records()
        return self._run_records_where(~F.col("is_archived"))

    def all_run_records(self) -> DataFrame:
        """Return the union of `run_log` and `archived_runs`."""
        records = (
            self._entries().filter(F.col("run_id").isNotNull()).drop(*LOCATION_COLUMNS)
        )
        if self.initial is None:
            return records
        return records.unionByName(self.initial.run_log, allowMissingColumns=True)

    def set_aside(self, feeds: DataFrame, run: "Run") -> None:
        """Archive the tables and run records of located feeds in one commit, resetting the feeds.

        Nothing is deleted; see `archived_tables` and `archived_runs`.
        """
        run = Run(self, self.versions.begin(run.version.number, _QUARANTINE_SUFFIX))
        archived = stage(
            feeds.select(*TABLE_KEY, *LOCATION_COLUMNS), f"{run.folder}/archived"
        )
        run.commit(archived.select(*TABLE_KEY, empty_segments().alias("segments")))

    def archived_tables(self) -> DataFrame:
        """Return the archived tables with their locations, for `read_feeds` and `inspect_feeds`."""
        paths = [
            f"{self.versions.path(v)}/archived"
            for v in self.versions.committed("archived")
        ]
        return self._read_entries(paths).select(*TABLE_KEY, *LOCATION_COLUMNS)

    def archived_runs(self) -> DataFrame:
        """Return the archived run records."""
        return self._run_records_where(F.col("is_archived"))

    def locate(self, feeds: DataFrame) -> DataFrame:
        """Add each feed's current `LOCATION_COLUMNS`. That data stays readable after later runs."""
        return feeds.drop(*LOCATION_COLUMNS).join(
            self._locations(), list(TABLE_KEY), "left"
        )

    def read(self, resource: Resource, output_format: str = PARQUET) -> DataFrame:
        """Read the current rows of all accounts for one resource and format.

        A corrupt CSV row fails the job.
        """
        rows = _assert_no_faults(self.inspect(resource, output_format))
        return rows.selectExpr(*resource.stored_schema.names)

    def inspect(self, resource: Resource, output_format: str) -> DataFrame:
        """Like `read`, but add a `fault` column to CSV rows and include the corrupt ones."""
        published = self.published(resource, output_format)
        if self.versions.committed():
            published = stage(published)
        dfs = [self.inspect_feeds(resource, published)]
        if self.initial is not None:
            initial = self._initial_rows(resource, output_format)
            dfs.append(initial.join(published, "account_id", "left_anti"))
        elif published.isEmpty():
            raise MissingTableError(
                f"No {output_format} table of {resource.name} is in {self.versions.folder}."
            )
        if output_format == PARQUET:
            dfs = [df.drop("fault") for df in dfs]
        return reduce(DataFrame.unionByName, dfs)

    def published(self, resource: Resource, output_format: str) -> DataFrame:
        """Return the published tables for one resource and format, with their locations."""
        predicate = (F.col("resource") == resource.name) & (
            F.col("output_format") == output_format
        )
        return self._locations().filter(predicate & F.isnotnull("segments"))

    def holders(self, resource: Resource, output_format: str) -> DataFrame:
        """Return each `account_id` with a published or initial table for a resource and format."""
        published = self.published(resource, output_format)
        accounts = published.filter(F.size("segments") > 0).select("account_id")
        if self.initial is None:
            return accounts
        initial = (
            self._initial_rows(resource, output_format).select("account_id").distinct()
        )
        return accounts.union(initial.join(published, "account_id", "left_anti"))

    def read_feeds(
        self, resource: Resource, feeds: DataFrame, *extra_cols: str
    ) -> DataFrame:
        """Like `read`, but for located feeds of one resource, adding `extra_cols` from `feeds`."""
        columns = (*resource.stored_schema.names, *extra_cols)
        dfs = self._parts(resource, feeds, extra_cols)
        return reduce(
            DataFrame.union, (_assert_no_faults(df).selectExpr(*columns) for df in dfs)
        )

    def read_windows(self, resource: Resource, feeds: DataFrame) -> DataFrame:
        """Read the rows of located feeds whose watermark is at or after the feed's `window_start`.

        Segments that end earlier are pruned, and the earliest start is pushed down to the scan.
        """
        watermark = F.col(resource.watermark)
        start = F.col("window_start")
        min_start = F.lit(feeds.agg(F.min(F.unix_micros(start))).first()[0]).cast(
            "bigint"
        )
        pruned_feeds = feeds.withColumn("segments", segments_overlapping_window(start))
        rows = self.read_feeds(resource, pruned_feeds, "window_start")
        return rows.filter(
            (watermark >= start) & (watermark >= F.timestamp_micros(min_start))
        )

    def inspect_feeds(
        self, resource: Resource, feeds: DataFrame, *extra_cols: str
    ) -> DataFrame:
        """Like `read_feeds`, but add a `fault` column to all rows and include the corrupt ones."""

        def with_fault(df: DataFrame) -> DataFrame:
            fault_expr = (
                "fault" if "fault" in df.columns else "CAST(NULL AS string) AS fault"
            )
            return df.selectExpr(*resource.stored_schema.names, *extra_cols, fault_expr)

        return reduce(
            DataFrame.union, map(with_fault, self._parts(resource, feeds, extra_cols))
        )

    def last_report(self) -> DataFrame:
        """Read the report of the latest run that saved one."""
        report_versions = self.versions.committed(having="report")
        if not report_versions:
            raise MissingTableError(
                f"No run has left a report in {self.versions.folder}."
            )
        return self.spark.read.parquet(Run(self, report_versions[-1]).report_path)

    def superseded_folders(self, resource: Resource) -> list[str]:
        """List a resource's folders that no current table references, without deleting them."""
        locations = self._locations().filter(F.col("resource") == resource.name)
        versions = locations.select(
            F.explode("segments.version").alias("name")
        ).distinct()
        referenced = {row.name for row in versions.collect()}
        committed = self.versions.committed(having=f"resource={resource.name}")
        superseded = (
            version for version in committed if str(version) not in referenced
        )
        return [
            f"{self.versions.path(version)}/resource={resource.name}"
            for version in superseded
        ]

    def data_path(
        self, version: Version | str, resource: Resource, fmt: FileFormat | str
    ) -> str:
        """Return a version's data folder for one resource, format and codec."""
        return f"{self.versions.path(version)}/resource={resource.name}/files={fmt}"

    def _parts(
        self, resource: Resource, feeds: DataFrame, extra_cols: Sequence[str]
    ) -> list[DataFrame]:
        """Return one DataFrame of feed rows per source: published or initial, Parquet or CSV."""
        feed_cols = dict.fromkeys(["account_id", "output_format", *extra_cols])
        feeds_with_table = feeds.filter(~F.array_size("segments").eqNullSafe(0))
        segments = feeds_with_table.select(*feed_cols, F.inline_outer("segments"))
        # Collects one row per data folder, regardless of the number of accounts.
        folders = (
            segments.select("output_format", "version", "codec").distinct().collect()
        )
        dfs = []
        for format_name in FORMATS:
            format_segments = segments.filter(F.col("output_format") == format_name)
            format_folders = [
                folder for folder in folders if folder.output_format == format_name
            ]
            paths = [
                self.data_path(
                    folder.version, resource, FileFormat(format_name, folder.codec)
                )
                for folder in format_folders
                if folder.version is not None
            ]
            if paths:
                read = (
                    self._published_parquet
                    if format_name == PARQUET
                    else self._published_csv
                )
                dfs.append(
                    read(
                        resource, paths, format_segments.filter(F.isnotnull("version"))
                    )
                )
            if len(paths) < len(format_folders) and self.initial is not None:
                initial = self._initial_rows(resource, format_name)
                dfs.append(
                    initial.join(
                        format_segments.filter(F.isnull("version")), "account_id"
                    )
                )
        return dfs or [
            create_empty_df(self.spark, resource.stored_schema).join(
                feeds, "account_id"
            )
        ]

    def _published_parquet(
        self, resource: Resource, paths: list[str], segments: DataFrame
    ) -> DataFrame:
        schema = resource.stored_schema.add("version", "string")
        rows = create_reader(self.spark, PARQUET, schema).load(
            paths, basePath=self.versions.folder
        )
        joined = rows.drop("resource", "files").join(
            segments, ["account_id", "version"]
        )
        return joined.filter(is_live(resource))

    def _published_csv(
        self, resource: Resource, paths: list[str], segments: DataFrame
    ) -> DataFrame:
        """Read CSV with `account_id` from the path. Unreadable files surface in the row count."""
        reader = self.spark.read.schema(
            "value string, version string, account_id bigint"
        ).options(
            basePath=self.versions.folder,
            pathGlobFilter="*.csv",
            ignoreCorruptFiles=True,
        )
        lines = with_file_position(reader.text(paths, lineSep="\n"))
        records = assemble_csv_records(
            lines.join(segments, ["account_id", "version"], "left_semi")
        )
        return parse_csv_rows(records, resource).join(segments, "account_id")

    def _initial_rows(self, resource: Resource, format_name: str) -> DataFrame:
        if format_name == PARQUET:
            return conform_to_schema(
                self.initial.stored(resource), resource.stored_schema
            )
        # Cache the parsed rows: a run reads its state repeatedly, and parsing CSV is expensive.
        if resource.name not in self._typed_csv:
            parsed = parse_csv_rows(self.initial.csv_rows, resource)
            self._typed_csv[resource.name] = checkpoint(parsed)
        return self._typed_csv[resource.name]

    def _entries(self) -> DataFrame:
        versions = self.versions.committed()
        return self._read_entries(
            [f"{self.versions.path(v)}/entries" for v in versions]
        )

    def _read_entries(self, paths: list[str]) -> DataFrame:
        if not paths:
            return create_empty_df(self.spark, _ENTRY_SCHEMA)
        return self.spark.read.schema(_ENTRY_SCHEMA).parquet(*paths)

    def _locations(self) -> DataFrame:
        order_cols = ["commit_number", "run_id"]
        entries = self._entries().select(*TABLE_KEY, *order_cols, *LOCATION_COLUMNS)
        return get_max_row_per_key(entries, TABLE_KEY, order_cols).drop(*order_cols)

    def _run_records_where(self, condition: Column) -> DataFrame:
        """Filter run records on `is_archived`, true if the table was archived after the run."""
        records = self.all_run_records()
        tombstones = self._entries().filter(F.size("segments") == 0)
        resets = tombstones.groupBy(*TABLE_KEY).agg(
            F.max("commit_number").alias("reset")
        )
        is_archived = F.expr("coalesce(commit_number, 0) < coalesce(reset, 0)")
        joined = records.join(resets, [*TABLE_KEY], "left").withColumn(
            "is_archived", is_archived
        )
        return joined.filter(condition).select(records.columns)


class Run:
    """An in-progress warehouse version. Call `write` for the data, then `commit`."""

    def __init__(self, warehouse: Warehouse, version: Version):
        self.warehouse = warehouse
        self.version = version
        self.folder = warehouse.versions.path(version)
        self.report_path = f"{self.folder}/report"
        self.started = datetime.now(UTC)

    def save_report(self, report: DataFrame) -> DataFrame:
        """Save the run's report alongside its data and return the saved copy."""
        return stage(report, self.report_path)

    def write(
        self, resource: Resource, rows: DataFrame, formats: Sequence[FileFormat]
    ) -> None:
        """Write rows sorted by account, watermark and `row_id`, routed by their `FORMAT_COLUMNS`.

        The rows are range-partitioned once, so a large account is spread over many files that cover
        consecutive periods. A Spark write supports only one format, so when there are several, rows
        for each non-default format go through a staging folder. If `first_row_id` is present, rows
        are assigned new ids that increase from that value in storage order.
        """
        date_order = [] if resource.is_snapshot else watermark_order(resource.watermark)
        row_id = (
            "first_row_id + sequence" if "first_row_id" in rows.columns else "row_id"
        )

        def sort_for_write(df: DataFrame, *partition_cols: str) -> DataFrame:
            ordered = sort_with_sequence(
                df, [*partition_cols, "account_id", *date_order, "row_id"]
            )
            return ordered.selectExpr(
                *partition_cols, f"{row_id} row_id", "account_id", *resource.columns
            )

        if len(formats) == 1:
            self._write_files(resource, sort_for_write(rows), *formats)
        elif formats:
            spark = self.warehouse.spark
            versions = self.warehouse.versions
            default_fmt = FileFormat()
            name = F.concat_ws("-", *FORMAT_COLUMNS)
            parent = f"resource={resource.name}"
            folder = F.when(name == str(default_fmt), name).otherwise(
                F.concat(F.lit("for-"), name)
            )
            routed = sort_for_write(rows.withColumn("files", folder), "files")
            default_fmt.write(routed, f"{self.folder}/{parent}", "files")
            versions.make_folder(self.version, f"{parent}/files={default_fmt}")

            def convert_staged(fmt: FileFormat) -> None:
                path = versions.make_folder(self.version, f"{parent}/files=for-{fmt}")
                staged = create_reader(spark, PARQUET, resource.stored_schema).load(
                    path
                )
                if fmt.name == CSV:
                    staged = _repartition_accounts(staged)
                ordered = staged.sortWithinPartitions(
                    "account_id", *date_order, "row_id"
                )
                self._write_files(resource, ordered, fmt)
                versions.discard(self.version, f"{parent}/files=for-{fmt}")

            run_concurrently(
                spark, convert_staged, [fmt for fmt in formats if fmt != default_fmt]
            )

    def written(self, feeds: DataFrame, renumbered: bool = True) -> DataFrame:
        """Point the location columns of prepared feeds at this run's output.

        `feeds` must have the new `record_count`, and `last_row_id` unless rows are `renumbered`.
        """
        segments = segments_after_write(self.version)
        location = {"segments": segments, "stored_rows": F.col("record_count")}
        if renumbered:
            location["last_row_id"] = F.col("first_row_id") + (ROW_IDS_PER_RUN - 1)
        return feeds.withColumns(location)

    def commit(self, tables: DataFrame) -> None:
        """Atomically commit the new `LOCATION_COLUMNS` and run records for `tables`.

        A row with a `run_mode` is also a run record and provides `compression`, `record_count`,
        `most_recent_record_utc`, `filters_hash` and `pull_id`. Its timestamps and engine version
        default to those of this run. Run ids are assigned consecutively in row order.
        """
        empty_df = create_empty_df(self.warehouse.spark, _ENTRY_SCHEMA)
        projected = tables.select(
            *(name for name in empty_df.columns if name in tables.columns)
        )
        entries, count = with_row_number(
            empty_df.unionByName(projected, allowMissingColumns=True)
        )
        first_id = find_first_free_run_id(self.warehouse.all_run_records(), count)
        defaults = {
            "engine_version": __version__,
            "run_started_utc": self.started,
            "run_completed_utc": max(self.started, datetime.now(UTC)),
        }
        metadata = {
            **{
                name: F.coalesce(name, F.lit(value)) for name, value in defaults.items()
            },
            "run_id": F.when(F.isnotnull("run_mode"), first_id + F.col("row_number")),
            "compression": F.nullif("compression", F.lit(NO_CODEC)),
            "commit_number": F.lit(self.version.number).cast("bigint"),
        }
        entries.withColumns(metadata).drop("row_number").write.parquet(
            f"{self.folder}/entries"
        )
        self.warehouse.versions.commit(self.version)

    def _write_files(
        self, resource: Resource, rows: DataFrame, fmt: FileFormat
    ) -> None:
        path = self.warehouse.data_path(self.version, resource, fmt)
        versions = self.warehouse.versions
        if fmt.name == CSV and versions.is_mounted:
            # Bypass Spark's writer, which would spawn processes and move a folder for each account.
            versions.make_folder(self.version, path.removeprefix(f"{self.folder}/"))
            address = versions.address + path.removeprefix(versions.folder)
            folder = F.concat(F.lit(f"{address}/account_id="), "account_id")
            write_table_files(fmt.place(rows), resource, folder, csv_checksums=True)
        elif fmt.name == CSV:
            fmt.write(rows.drop("row_id"), path, "account_id")
        else:
            fmt.write(rows, path)


def has_writable_codec() -> Column:
    """Return a predicate for whether Spark can write a feed's `compression` codec."""
    return F.col("compression").isin(*WRITABLE_CODECS)


def filter_writable_feeds(feeds: DataFrame) -> DataFrame:
    """Return the feeds that satisfy `has_writable_codec` and log the rest."""
    rejected = feeds.filter(~has_writable_codec()).select(
        "account_id", "resource", "compression"
    )
    log_findings(logger, "Codec not available, feed refused", rejected)
    return feeds.filter(has_writable_codec())


def get_distinct_formats(feeds: DataFrame) -> list[FileFormat]:
    """Collect the distinct format and codec pairs used by `feeds` (at most six)."""
    return [
        FileFormat(*pair) for pair in feeds.select(*FORMAT_COLUMNS).distinct().collect()
    ]


def _repartition_accounts(rows: DataFrame) -> DataFrame:
    """Repartition rows from range-partitioned files across all cores, preserving account order.

    Creating an account's folder and file takes far longer than writing a few rows to it, so tasks
    cannot be balanced by data size. An account is split only at existing file boundaries.
    """
    num_partitions = max(
        rows.sparkSession.sparkContext.defaultParallelism, len(rows.inputFiles())
    )
    with_source = rows.withColumn("source", F.col("_metadata.file_name"))
    return with_source.repartitionByRange(num_partitions, "account_id", "source").drop(
        "source"
    )


def _assert_no_faults(rows: DataFrame) -> DataFrame:
    """Drop the `fault` column if present, failing the job on any row where it is not null."""
    if "fault" not in rows.columns:
        return rows
    message = F.format_string("Stored CSV row %d is corrupt: %s", "row_id", "fault")
    account_id = F.when(F.isnull("fault"), F.col("account_id")).otherwise(
        F.raise_error(message)
    )
    # The check must not be pushed below a join, where it would run on other accounts' rows.
    other_cols = F.expr("* EXCEPT (account_id, fault)")
    return rows.select(other_cols, projection_barrier({"account_id": account_id}))
