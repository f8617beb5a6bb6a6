"""Per-run workspace: a catalog namespace and a new folder on shared storage."""

import logging
import re
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from tablewright.errors import MaintenanceError, PlanError
from tablewright.storage.folders import Folder, find_paths, shared_folder, unique_name
from tablewright.storage.scratch import write_and_read
from tablewright.storage.states import TableStateStore

logger = logging.getLogger(__name__)


def sql_string(text: str) -> str:
    """Quote text as a Spark SQL string literal."""
    escaped = text.replace("\\", "\\\\").replace("'", "\\'")
    return f"'{escaped}'"


def validate_identifier(name: str) -> str:
    """Return ``name`` if it is a valid unquoted SQL identifier; otherwise raise ``ValueError``."""
    if not re.fullmatch(r"[A-Za-z_][A-Za-z0-9_]*", name):
        raise ValueError(f"{name!r} must consist of letters, digits and underscores")
    return name


class Workspace:
    """Storage for a run's tables, plans, backups and logs.

    If ``namespace`` is omitted, the run gets a private one. Pass an existing one to reuse tables
    from earlier runs. The namespace's ``home`` is under ``root``, which defaults to the cluster's
    shared folder, and each run writes to a new ``folder`` inside ``home``.
    """

    def __init__(
        self, spark: SparkSession, namespace: str | None = None, root: str | None = None
    ):
        self.spark = spark
        self.namespace = validate_identifier(namespace or unique_name("work")).lower()
        self.home = f"{(root or shared_folder(spark)).rstrip('/')}/{self.namespace}"
        self.folder = Folder.fresh(spark, "run", self.home)
        self._made_namespace = namespace is None or not spark.catalog.databaseExists(
            namespace
        )
        self._create_namespace()
        logger.info(
            "new files of namespace %s go to %s", self.namespace, self.folder.path
        )

    @classmethod
    def at(cls, spark: SparkSession, home: str) -> "Workspace":
        """Start a new run in the namespace stored at ``home``."""
        root, _, namespace = home.rstrip("/").rpartition("/")
        return cls(spark, namespace, root)

    def qualified(self, name: str) -> str:
        """Return the qualified name of a table or view in this workspace."""
        return f"{self.namespace}.{validate_identifier(name)}"

    def path(self, name: str) -> str:
        """Return the path of the result saved under ``name``."""
        return (self.folder / name).path

    def save(self, name: str, df: DataFrame) -> DataFrame:
        """Write a plan, backup or report under a new name and read it back."""
        return write_and_read(df, self.folder / name)

    def save_dated(self, name: str, df: DataFrame) -> str:
        """Save a result, such as a plan, under a unique timestamped name and return its path."""
        timestamped_name = unique_name(f"{name}_{datetime.now(UTC):%Y%m%dT%H%M%S%f}")
        self.save(timestamped_name, df)
        return self.path(timestamped_name)

    def latest_saved(self, name: str) -> str:
        """Return the path of the latest ``save_dated`` result across the namespace's runs."""
        success_markers = self.of_all_runs(f"{name}_[0-9]*/_SUCCESS")
        if not success_markers:
            raise PlanError(f"no {name} was saved in {self.home}")
        return max(success_markers, key=lambda path: path.split("/")[-2]).removesuffix(
            "/_SUCCESS"
        )

    def of_all_runs(self, pattern: str) -> list[str]:
        """List the paths that match a glob pattern across all run folders."""
        return find_paths(self.spark, self.home, f"run_*/{pattern}")

    def states_of(self, name: str) -> TableStateStore:
        """Return the state store used to restore a table without the catalog."""
        return TableStateStore(
            self.spark, f"{self.home}/states/{validate_identifier(name).lower()}"
        )

    def create_view(self, name: str, query: str) -> str:
        """Create or replace a view in a single statement and return its qualified name."""
        view_name = self.qualified(name)
        command = "ALTER" if self.spark.catalog.tableExists(view_name) else "CREATE"
        self.spark.sql(f"{command} VIEW {view_name} AS {query}")
        return view_name

    def refuse_managed(self, name: str) -> None:
        """Raise if ``name`` is a managed table, since dropping it would delete its data files."""
        catalog = self.spark.catalog
        table_name = self.qualified(name)
        if (
            catalog.tableExists(table_name)
            and catalog.getTable(table_name).tableType == "MANAGED"
        ):
            raise MaintenanceError(
                f"{table_name} is a managed table and will not be dropped"
            )

    def reset(self) -> None:
        """Drop all tables and views in the namespace without deleting any data files.

        Spark deletes the folder of a dropped namespace, so the namespace itself is dropped and
        recreated only if this workspace created it.
        """
        tables = [
            t
            for t in self.spark.catalog.listTables(self.namespace)
            if not t.isTemporary
        ]
        for table in tables:
            self.refuse_managed(table.name)
        for table in tables:
            object_type = "VIEW" if table.tableType == "VIEW" else "TABLE"
            self.spark.sql(f"DROP {object_type} {self.qualified(table.name)}")
        for path in find_paths(self.spark, self.home, "states/*"):
            TableStateStore(self.spark, path).save(None)
        if self._made_namespace:
            self.spark.sql(f"DROP DATABASE {self.namespace}")
            self._create_namespace()

    def _create_namespace(self) -> None:
        location = sql_string(self.path("namespace"))
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {self.namespace} LOCATION {location}"
        )
