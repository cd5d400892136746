"""Index-based search and maintenance for the directory written by ``write_sorted_codes``.

Files are immutable. Appends, deletes and compactions are copy-on-write: they write replacements for the affected
files, then commit a new index version. Readers use the latest complete version, so they always see a consistent
snapshot. A row's position is its offset within its file plus that file's ``first_position`` in the index, so a change
does not require rewriting subsequent files. Only one writer may run at a time.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, struct, substring_index

from ladderkey.functions.numbers import double_sql, with_number
from ladderkey.jobs.store import ROWS_PER_FILE
from ladderkey.operators import range_search
from ladderkey.operators.intervals import IntervalIndex
from ladderkey.operators.joins import broadcast_if_small, join_sized, union_by_name
from ladderkey.operators.key_ring import KeyRing, cross_join_keys
from ladderkey.operators.scans import (
    ROW_COUNT,
    max_aggregate,
    scan,
    total,
    sum_weights_in_ranges,
)
from ladderkey.sources.files import (
    check_outputs_disjoint_from_tables,
    glob_paths,
    overwrite_writer,
    write_table,
)
from ladderkey.workspace import (
    SizedFrame,
    materialize,
    materialize_with_metrics,
    materialize_with_count,
)

_INDEX = (
    "key_id long, file_name string, row_count long, first_position long, least_code double, greatest_code double, "
    "folder string, new_rows long"
)
# Files written by an append include ``is_new`` and store each new record's id as ``coded_id``.
_ROW = "coded_id long, account_id long, code double, is_new boolean"
_IDENTITY = ["is_new", "coded_id"]
_ORDER = "code", *_IDENTITY
_RUN = "key_id", "run"
_FILE = "folder || '/' || file_name AS file"


class SortedStore:
    """Read, search and update the sorted store at ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark, self._path = spark, path

    def index(self) -> DataFrame:
        """Return the current index: each file's ``folder``, key, row count, first position and code range."""
        versions = self._versions("/_SUCCESS")
        index = self._spark.read.schema(_INDEX).parquet(
            self._index_path(max(versions, default=0))
        )
        return index.withColumn(
            "folder", expr("coalesce(folder, 'key_id=' || key_id)")
        ).fillna(0, ["new_rows"])

    def read(self) -> DataFrame:
        """Return all rows with ``origin``, ``row_id``, ``account_id``, ``key_id``, ``code`` and ``sort_position``."""
        id_exprs = "IF(is_new, 'new', 'stored') AS origin", "coded_id AS row_id"
        return self._rows(self.index()).selectExpr(
            *id_exprs, "account_id", "key_id", "code", "sort_position"
        )

    def code_range(self, key_id: int, low_code: float, high_code: float) -> DataFrame:
        """Return one key's rows in an inclusive code range, skipping files that do not overlap it."""
        low = double_sql(low_code)
        high = double_sql(high_code)
        files = self.index().filter(
            f"key_id = {key_id}L AND greatest_code >= {low} AND least_code <= {high}"
        )
        return self._rows(files).filter(f"code BETWEEN {low} AND {high}")

    def search(self, requests: DataFrame, ring: KeyRing) -> DataFrame:
        """Return the match count and the first and last match's position and id per range request and monotone key.

        Only files whose code range overlaps a request are read, each once per batch. A missing file fails the search.
        Nothing is decoded, and requests are never joined to their individual files or matching rows.
        """
        requests = range_search.deduplicate_requests(requests)
        ranges = range_search.build_code_ranges(requests, ring).frame
        range_starts = ranges.selectExpr(
            "key_id", "low_code AS code", "high_code", "request_id"
        )
        sweep_events = union_by_name(
            range_starts, self.index().withColumn("code", col("greatest_code"))
        )
        sweep_events = scan(
            sweep_events,
            ["code", "first_position", "request_id"],
            {"reached": max_aggregate("high_code")},
            by=["key_id"],
        )
        candidate_rows = self._rows(sweep_events.filter("reached >= least_code"))
        match_summary = range_search.summarize_range_matches(
            ranges, candidate_rows, ["sort_position", "coded_id"]
        )
        request_key_pairs = cross_join_keys(
            requests.select("request_id"), ring.monotone
        )
        return request_key_pairs.join(
            match_summary, ["request_id", "key_id"], "left"
        ).selectExpr(
            "request_id",
            "key_id",
            "coalesce(matches, 0) AS matches",
            *[f"{end}.sort_position AS {end}_position" for end in ("first", "last")],
            *[f"{end}.coded_id AS {end}_coded_id" for end in ("first", "last")],
        )

    def append(
        self, records: DataFrame, ring: KeyRing, rows_per_file: int = ROWS_PER_FILE
    ) -> None:
        """Encode records (``record_id``, ``account_id``, ``value``) with the current key and merge them into the store.

        Within the same code, appended records sort after the original rows, ordered by id. Rows that share an id are
        assumed to be duplicates, and records already in the store are skipped, so an append is idempotent and safe to
        retry. Records that cannot be encoded are added to ``quarantine`` with their ``status``.
        """
        key_id = ring.current.key_id
        index = materialize(self.index())
        check_outputs_disjoint_from_tables([records, *ring.tables], self._path)
        encoded = ring.encode(
            with_number(records.select("record_id", "account_id", "value"))
        )
        encoded = materialize(
            encoded.select("record_id", "account_id", "code", "status").distinct()
        )
        self._quarantine(encoded.filter("status != 'coded'").drop("code"))

        incoming = encoded.dropna(subset="code").selectExpr(
            "record_id AS coded_id", "account_id", "code"
        )
        existing = self._rows(index.filter("new_rows > 0")).filter("is_new")
        new_rows = materialize_with_count(
            incoming.join(existing, "coded_id", "left_anti").withColumn(
                "is_new", lit(True)
            )
        )
        if not new_rows.rows:
            return
        files = materialize(
            _mark_touched_files(index.filter(f"key_id = {key_id}L"), new_rows.frame)
        )
        rows = self._with_fresh(
            files.filter("is_touched"),
            new_rows.frame.withColumn("key_id", expr(f"{key_id}L")),
        )
        other_key_files = index.filter(f"key_id != {key_id}L").withColumn(
            "run", col("first_position")
        )
        unchanged_files = union_by_name(
            files.filter("NOT is_touched AND file_name IS NOT NULL"), other_key_files
        )
        self._replace_runs(unchanged_files, rows, rows_per_file)

    def delete(
        self, rows_to_delete: DataFrame, rows_per_file: int = ROWS_PER_FILE
    ) -> int:
        """Delete rows by ``origin`` and ``row_id`` (as returned by ``read``) and return the number deleted.

        The lookup reads only ids, and only files containing a match are rewritten. Null, duplicate and unknown ids
        are ignored, so a delete is idempotent and safe to retry. A deleted record can be appended again. Deleted
        rows remain on disk until the ``superseded_files`` are removed.
        """
        delete_ids = rows_to_delete.filter(
            "origin IN ('stored', 'new') AND row_id IS NOT NULL"
        )
        delete_ids = delete_ids.selectExpr(
            "origin = 'new' AS is_new", "bigint(row_id) AS coded_id"
        ).distinct()
        delete_ids, metrics = materialize_with_metrics(
            delete_ids, stored="count_if(NOT is_new)"
        )
        delete_ids = broadcast_if_small(SizedFrame(delete_ids, metrics["row_count"]))
        index = materialize(self.index().withColumn("start", col("first_position")))

        candidate_rows = self._rows(
            index if metrics["stored"] else index.filter("new_rows > 0"), "start"
        )
        deletes_per_file = (
            candidate_rows.join(delete_ids, _IDENTITY, "left_semi")
            .groupBy("key_id", "start")
            .count()
        )
        deletes_per_file, metrics = materialize_with_metrics(
            deletes_per_file, deleted="coalesce(sum(count), 0)"
        )
        if metrics["deleted"]:
            index_with_counts = index.join(
                deletes_per_file, ["key_id", "start"], "left"
            )
            files = materialize(
                _assign_run_ids(
                    index_with_counts.withColumn(
                        "is_touched", expr("count IS NOT NULL")
                    )
                )
            )
            remaining = self._rows(files.filter("is_touched"), "run").join(
                delete_ids, _IDENTITY, "left_anti"
            )
            self._replace_runs(files.filter("NOT is_touched"), remaining, rows_per_file)
        return metrics["deleted"]

    def compact(self, rows_per_file: int = ROWS_PER_FILE) -> int:
        """Merge a key's adjacent files that are each less than half full, and return the number of files replaced.

        Appends and deletes leave small files that every search has to open. Row positions are unchanged.
        """
        files = _assign_run_ids(
            self.index().withColumn(
                "is_touched", expr(f"2 * row_count < {rows_per_file}")
            )
        )
        files = scan(
            files,
            ["first_position"],
            {},
            {"neighbours": ROW_COUNT},
            by=[*_RUN, "is_touched"],
        )
        files = _assign_run_ids(
            files.withColumn("is_touched", expr("is_touched AND neighbours > 1")).drop(
                "run"
            )
        )
        size_exprs = {
            "files": "count_if(is_touched)",
            "moved": "sum(IF(is_touched, row_count, 0))",
        }
        files, metrics = materialize_with_metrics(files, **size_exprs)
        if metrics["files"]:
            rows = self._rows(files.filter("is_touched"), "run")
            num_partitions = -(-metrics["moved"] // rows_per_file)
            self._replace_runs(
                files.filter("NOT is_touched"), rows, rows_per_file, num_partitions
            )
        return metrics["files"]

    def superseded_files(self) -> DataFrame:
        """Return the ``path``, ``length`` and ``modificationTime`` of data files not referenced by the current index.

        A retention policy can delete them once all earlier searches have finished and no write is in progress.
        """
        directories = "key_id=*", "_deliveries/*"
        directories = [
            path
            for pattern in directories
            for path in glob_paths(self._spark, f"{self._path}/codes/{pattern}")
        ]
        reader = self._spark.read.format("binaryFile").options(
            recursiveFileLookup=True, pathGlobFilter="*.parquet"
        )
        data_files = (
            reader.load(directories)
            .drop("content")
            .withColumn("file", substring_index("path", "/codes/", -1))
        )
        return data_files.join(
            self.index().selectExpr(_FILE), "file", "left_anti"
        ).drop("file")

    def _index_path(self, version: int) -> str:
        # Later versions are nested under version 0, where its readers ignore them and a full rewrite removes them.
        return (
            f"{self._path}/index/_versions/{version}"
            if version
            else f"{self._path}/index"
        )

    def _versions(self, suffix: str = "") -> list[int]:
        paths = glob_paths(self._spark, f"{self._path}/index/_versions/*{suffix}")
        return [int(path.removesuffix(suffix).rpartition("/")[2]) for path in paths]

    def _rows(self, entries: DataFrame, *extra_columns: str) -> DataFrame:
        """Read only the files in these index entries. The entries are collected because Spark needs a list of paths."""
        file_entries = entries.selectExpr(
            _FILE, "key_id", "first_position", *extra_columns
        )
        arrow_entries = file_entries.toArrow()
        paths = [
            f"{self._path}/codes/{file}" for file in arrow_entries["file"].to_pylist()
        ]
        if not paths:
            long_fields = [
                f"{name} long" for name in ("key_id", "sort_position", *extra_columns)
            ]
            return self._spark.createDataFrame([], ", ".join([_ROW, *long_fields]))
        rows = (
            self._spark.read.schema(_ROW)
            .option("ignoreMissingFiles", False)
            .parquet(*paths)
            .selectExpr(
                "* EXCEPT (is_new)",
                "is_new IS TRUE AS is_new",
                "substring_index(_metadata.file_path, '/codes/', -1) AS file",
                "_metadata.row_index",
            )
        )
        rows = join_sized(
            rows,
            SizedFrame(self._spark.createDataFrame(arrow_entries), len(paths)),
            ["file"],
            "left",
        )
        with_position = rows.withColumn(
            "sort_position", expr("first_position + row_index")
        )
        return with_position.drop("file", "row_index", "first_position")

    def _with_fresh(self, touched_files: DataFrame, new_rows: DataFrame) -> DataFrame:
        """Union ``new_rows`` with the rows of ``touched_files``, tagging each row with its ``run``."""
        runs = materialize_with_count(
            touched_files.groupBy("run").agg(
                F.min("low").alias("low"), F.max("high").alias("high")
            )
        )
        with_run = (
            IntervalIndex(runs, "low", "high")
            .join(new_rows, "code", "around")
            .select(*new_rows.columns, "around.run")
        )
        return with_run.union(
            self._rows(touched_files.filter("file_name IS NOT NULL"), "run").select(
                with_run.columns
            )
        )

    def _replace_runs(
        self,
        unchanged_files: DataFrame,
        rows: DataFrame,
        rows_per_file: int,
        num_partitions: int | None = None,
    ) -> None:
        """Write ``rows``, then commit an index with each run's new files ahead of the unchanged file that ends it."""
        new_files = self._write_runs(rows, rows_per_file, num_partitions).withColumn(
            "ends_run", lit(False)
        )
        files = union_by_name(
            new_files,
            unchanged_files.drop("first_position").withColumn("ends_run", lit(True)),
        )
        index = scan(
            files,
            ["run", "ends_run", "first_row"],
            {"first_position": total("row_count")},
            by=["key_id"],
        )
        write_table(
            index.select(self.index().columns),
            self._index_path(max(self._versions(), default=0) + 1),
        )

    def _write_runs(
        self, rows: DataFrame, rows_per_file: int, num_partitions: int | None
    ) -> DataFrame:
        """Write the rows sorted and partitioned by key and run, and return metadata for the new files."""
        rows = rows.select(*_RUN, *_ORDER, "account_id")
        sort_columns = (*_RUN, *_ORDER)
        partitioned = (
            rows.repartitionByRange(num_partitions, *sort_columns)
            if num_partitions
            else rows.repartitionByRange(*sort_columns)
        )
        batch_dir = f"_deliveries/{uuid.uuid4().hex}"
        writer = overwrite_writer(
            partitioned.sortWithinPartitions(*sort_columns)
        ).option("maxRecordsPerFile", rows_per_file)
        writer.parquet(f"{self._path}/codes/{batch_dir}", partitionBy=list(_RUN))
        written = self._spark.read.schema(rows.schema).parquet(
            f"{self._path}/codes/{batch_dir}"
        )
        return written.groupBy(*_RUN, expr("_metadata.file_name AS file_name")).agg(
            expr(f"'{batch_dir}/key_id=' || key_id || '/run=' || run AS folder"),
            expr("count(*) AS row_count"),
            expr("count_if(is_new) AS new_rows"),
            expr("min(code) AS least_code"),
            expr("max(code) AS greatest_code"),
            F.min(struct(*_ORDER)).alias("first_row"),
        )

    def _quarantine(self, records: DataFrame) -> None:
        path = f"{self._path}/quarantine"
        existing = self._spark.read.schema(records.schema).parquet(
            *glob_paths(self._spark, path)
        )
        new_records = materialize_with_count(
            records.join(existing, "record_id", "left_anti")
        )
        if new_records.rows or not existing.inputFiles():
            new_records.frame.write.parquet(path, mode="append")


def _mark_touched_files(files: DataFrame, new_rows: DataFrame) -> DataFrame:
    """Set ``is_touched`` on one key's files whose range contains a new row, and assign ``run`` ids.

    Each file covers the codes from ``low`` (the previous file's maximum) to ``high`` (its own maximum). Both bounds
    are inclusive because a code may span files. A sentinel entry with no file covers the codes past the last file.
    """
    sentinel = files.sparkSession.range(1).selectExpr(
        "double('inf') AS high", f"{2**63 - 1}L AS first_position"
    )
    files = union_by_name(files.withColumn("high", col("greatest_code")), sentinel)
    files = materialize(
        scan(files, ["first_position"], {"low": max_aggregate("high")}).fillna(
            float("-inf"), ["low"]
        )
    )
    match_counts = sum_weights_in_ranges(
        new_rows.groupBy("code").count().toDF("x", "weight"),
        files,
        [],
        ["first_position"],
    )
    return _assign_run_ids(
        files.join(
            match_counts.selectExpr("first_position", "weight > 0 AS is_touched"),
            "first_position",
        ),
        by=(),
    )


def _assign_run_ids(files: DataFrame, by: Sequence[str] = ("key_id",)) -> DataFrame:
    """Assign a ``run`` id to each group of consecutive ``is_touched`` files and the untouched file that follows it."""
    return scan(
        files, ["first_position"], {"run": total("IF(is_touched, 0, 1)")}, by=by
    )
