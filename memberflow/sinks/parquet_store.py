"""Store implementation backed by Parquet folders on a shared file system.

Spark writes each change to a separate folder. The commit is the creation of a small JSON manifest
listing the folders of every table. Folders that no manifest references, such as those left by a
failed attempt, are never read.

    <root>/<table>/<version>-<id>/part-*.parquet
    <root>/_commits/<version>.json
"""

import json
import uuid
from collections import deque
from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor, wait
from functools import reduce
from itertools import groupby

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import desc, row_number

from memberflow.errors import StateConflictError
from memberflow.schemas import to_ddl
from memberflow.sinks.store import TableChange, Store, Table
from memberflow.sources.tables import empty_table
from memberflow.workspace import Folder

_COMMITS_DIR = "_commits"

# Folders of this generation are never compacted again, which bounds the work per commit.
_MAX_GENERATION = 4

_TO_NUMERIC_SQL = {"timestamp": "unix_micros({})", "date": "unix_date({})"}


class ParquetStore(Store):
    """The store at `root`, as of its latest commit. Reopen it to see another process's commits.

    When a table's last `fold_at` folders share a generation, they are compacted into one, up to
    a few hours' worth of commits. Older data is not rewritten. Files written by this instance are
    deleted once they have been unreferenced for `keep_commits` commits.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        *,
        fold_at: int = 8,
        keep_commits: int = 720,
    ):
        self._spark = spark
        self._folder = Folder(spark, root)
        self._fold_at = fold_at
        self._keep_commits = keep_commits
        self._writers = ThreadPoolExecutor(thread_name_prefix="store-writer")
        self._own_files: set[str] = set()
        self._retired: deque[set[str]] = deque()

        commits = [
            name
            for name in self._folder.entries(_COMMITS_DIR)
            if name.endswith(".json")
        ]
        self._head = {"version": 0, "notes": {}, "tables": {}}
        if commits:
            self._head = json.loads(
                self._folder.read_text(f"{_COMMITS_DIR}/{max(commits)}")
            )

    @property
    def version(self) -> int:
        return self._head["version"]

    @property
    def notes(self) -> Mapping[str, object]:
        return self._head["notes"]

    def holds(self, table: Table) -> bool:
        return table.name in self._head["tables"]

    def read(self, table: Table, where: str = "true") -> DataFrame:
        entry = self._head["tables"].get(table.name)
        if entry is None:
            return empty_table(self._spark, table.columns)
        return _filter_by_lower_bound(
            self._current_rows(table, entry["parts"], where), entry["floor"]
        )

    def commit(self, changes: Sequence[TableChange], **notes: object) -> None:
        version = self.version + 1
        futures = {
            change.table.name: self._writers.submit(
                inheritable_thread_target(self._spark)(self._stage), change, version
            )
            for change in changes
        }
        wait(futures.values())
        tables = {
            **self._head["tables"],
            **{name: future.result() for name, future in futures.items()},
        }
        manifest = {
            "version": version,
            "notes": {**self.notes, **notes},
            "tables": tables,
        }
        commit_file = f"{_COMMITS_DIR}/{version:012d}.json"
        try:
            self._folder.create_text(commit_file, json.dumps(manifest, indent=1))
        except FileExistsError as exc:
            raise StateConflictError(
                f"another writer has committed to {self._folder.path}"
            ) from exc
        self._head = manifest
        self._tidy_up(commit_file)

    def _stage(self, change: TableChange, version: int) -> dict:
        """Write a change's rows, compact if needed, and return the table's entry for the next manifest."""
        table = change.table
        entry = self._head["tables"].get(table.name, {"parts": [], "floor": None})
        lower_bound = change.floor or entry["floor"]

        def write_part(
            df: DataFrame, generation: int, existing_parts: list[dict]
        ) -> list[dict]:
            # A keyed row below the lower bound must remain as a tombstone for older rows with the same key.
            output_df = (
                df
                if table.key and existing_parts
                else _filter_by_lower_bound(df, lower_bound)
            )
            if table.sorted_by:
                output_df = output_df.sortWithinPartitions(table.sorted_by)
            folder = f"{table.name}/{version:012d}-{uuid.uuid4().hex}"
            output_df.selectExpr("*", f"{version}L AS _version").write.parquet(
                f"{self._folder.path}/{folder}"
            )
            self._own_files.add(folder)
            return [*existing_parts, {"folder": folder, "generation": generation}]

        parts = write_part(
            table.conform(change.rows), 0, _get_retained_parts(entry["parts"], change)
        )
        while len(parts) >= self._fold_at:
            if (
                not parts[-self._fold_at]["generation"]
                == parts[-1]["generation"]
                < _MAX_GENERATION
            ):
                break
            compacted_df = self._current_rows(table, parts[-self._fold_at :]).hint(
                "rebalance"
            )
            parts = write_part(
                compacted_df, parts[-1]["generation"] + 1, parts[: -self._fold_at]
            )
        return {"parts": parts, "floor": lower_bound}

    def _current_rows(
        self, table: Table, parts: list[dict], where: str = "true"
    ) -> DataFrame:
        reader = self._spark.read.schema(
            to_ddl({**table.columns, "_version": "bigint"})
        )
        scans = []
        for upper_bounds, part_group in groupby(
            parts, lambda part: part.get("below", {})
        ):
            scan = reader.parquet(
                *(f"{self._folder.path}/{part['folder']}" for part in part_group)
            )
            for column, value in upper_bounds.items():
                numeric_expr = _TO_NUMERIC_SQL.get(table.columns[column], "{}").format(
                    column
                )
                scan = scan.filter(f"({numeric_expr} < {value}) IS NOT FALSE")
            scans.append(scan)
        df = reduce(DataFrame.union, scans).filter(where)
        if table.key and len(parts) > 1:
            version_window = Window.partitionBy(*table.key).orderBy(desc("_version"))
            df = df.withColumn("_age", row_number().over(version_window)).filter(
                "_age = 1"
            )
        return df.drop("_version", "_age")

    def _tidy_up(self, commit_file: str) -> None:
        referenced_folders = {
            part["folder"]
            for entry in self._head["tables"].values()
            for part in entry["parts"]
        }
        self._retired.append(self._own_files - referenced_folders)
        self._own_files = (self._own_files & referenced_folders) | {commit_file}
        while len(self._retired) > self._keep_commits:
            for name in self._retired.popleft():
                self._folder.remove(name)


def _get_retained_parts(parts: list[dict], change: TableChange) -> list[dict]:
    """Return the parts retained after a change, recording any range delete as an exclusive upper bound."""
    if change.replace:
        return []
    if change.withdraw is None:
        return parts
    column, value = change.withdraw

    def tighten_bounds(upper_bounds: dict) -> dict:
        return {**upper_bounds, column: min(value, upper_bounds.get(column, value))}

    return [{**part, "below": tighten_bounds(part.get("below", {}))} for part in parts]


def _filter_by_lower_bound(df: DataFrame, lower_bound: Sequence | None) -> DataFrame:
    if lower_bound is None:
        return df
    column, min_value = lower_bound
    return df.filter(f"{column} >= {min_value}")
