"""A warehouse that registers its tables in the catalog so that other applications can query them by name.

No data is copied: a table's catalog entry points to the folder of its current version, and is updated only after
the next version is fully written. Sessions already using a table see the new version after ``REFRESH TABLE``.
"""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from placard.runtime.shared_path import SharedPath
from placard.sources.warehouse import Progress, Table, Warehouse, StagedFiles


def _quote_identifier(*parts: str) -> str:
    return ".".join("`" + part.replace("`", "``") + "`" for part in parts)


def _quote_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


class PublishedWarehouse(Warehouse):
    """Registers unbucketed tables as ``namespace.name`` when they are replaced, and reads through the catalog."""

    def __init__(self, spark: SparkSession, root: str, namespace: str):
        super().__init__(spark, SharedPath(spark, root).qualified())
        self.namespace = namespace
        spark.sql(
            f"CREATE NAMESPACE IF NOT EXISTS {_quote_identifier(namespace)} LOCATION {_quote_literal(self.root)}"
        )

    def table(
        self, name: str, schema: StructType | str | None = None, **options: str | None
    ) -> Table:
        return _PublishedTable(self, name, schema, **options)

    def read(self, name: str) -> DataFrame:
        # Without a metastore, catalog entries are lost when the process exits.
        if not self.spark.catalog.tableExists(_quote_identifier(self.namespace, name)):
            self.publish(self.table(name))
        return self.spark.table(_quote_identifier(self.namespace, name))

    def publish(self, table: Table) -> None:
        """Register the table's current version in the catalog, replacing any table or view of the same name."""
        spark = self.spark
        name = _quote_identifier(self.namespace, table.name)
        df = table.read()
        (folder,) = table.folders()
        description = f"Published from {self.path(table.name)}"
        entry = (
            spark.catalog.getTable(name) if spark.catalog.tableExists(name) else None
        )
        if (
            entry
            and entry.description == description
            and spark.table(name).dtypes == df.dtypes
        ):
            spark.sql(f"ALTER TABLE {name} SET LOCATION {_quote_literal(folder)}")
            return
        if entry:
            spark.sql(f"DROP {'VIEW' if entry.tableType == 'VIEW' else 'TABLE'} {name}")
        spark.catalog.createTable(
            name, folder, table.file_format, df.schema, description
        )


class _PublishedTable(Table):
    def replace(
        self,
        data: DataFrame | StagedFiles,
        progress: Progress = None,
        buckets: Collection[int] | None = None,
    ) -> Table:
        super().replace(data, progress, buckets)
        if not self._bucket_by:
            self._warehouse.publish(self)
        return self
