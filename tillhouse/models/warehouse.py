"""Access to the tables stored in the warehouse directory."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tillhouse.models.builds import BuildInputs, BuildLog, LiveVersion, VersionedTables
from tillhouse.models.gold import LAYOUTS
from tillhouse.scratch import resolve_target_dir
from tillhouse.sources.files import Location
from tillhouse.sources.tables import TableLayout, Table, export


class Warehouse:
    """Read and write tables by name. Star schema tables are committed together; others are committed independently.

    Without ``root``, output goes to a new directory on the cluster's shared storage, as a trial run.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = resolve_target_dir(spark, root).rstrip("/")
        self.location = Location(spark, self.root)
        self.builds = BuildLog(self.location)

    def path(self, name: str) -> str:
        """Return the path of a table or fitted model."""
        return f"{self.root}/{name}"

    def progress(self, name: str) -> str:
        """Return the checkpoint path of an incremental job."""
        return self.path(f"_progress/{name}")

    def table(self, name: str, layout: TableLayout = TableLayout()) -> Table:
        """Return a handle to a table, which need not exist yet. Gold tables always use their predefined layouts."""
        if name in LAYOUTS:
            return Table(
                self.spark,
                self.path(name),
                LAYOUTS[name],
                LiveVersion(self.builds, name),
            )
        return Table(self.spark, self.path(name), layout)

    def read(self, name: str) -> DataFrame:
        """Read the current version of a table."""
        return self.table(name).read()

    def gold(self, run_ts: datetime | None = None) -> VersionedTables:
        """Return the star schema tables of the build at ``run_ts``, defaulting to the live build."""
        return self.builds.tables(run_ts and self.builds.at(run_ts))

    def store(
        self,
        name: str,
        rows: DataFrame,
        layout: TableLayout = TableLayout(),
        basis: BuildInputs | None = None,
    ) -> DataFrame:
        """Overwrite a table and read it back. Recording ``basis`` lets a gold table be refreshed incrementally."""
        if name not in LAYOUTS:
            self.table(name, layout).replace(rows)
            return self.read(name)
        with self.builds.draft() as draft:
            draft.table(name).replace(rows, note=basis and draft.note(basis))
            self.builds.amend(draft)
        return draft.read(name)

    def export(self, name: str, rows: DataFrame) -> DataFrame:
        """Overwrite a plain Parquet directory for external tools and read it back."""
        return export(rows, self.root, name)

    def side_tables(self) -> list[Table]:
        """List the stored tables outside the star schema."""
        names = [
            *self.location.names(),
            *(f"models/{name}" for name in (self.location / "models").names()),
        ]
        tables = (self.table(name) for name in names if name not in LAYOUTS)
        return [table.as_stored() for table in tables if table.exists()]
