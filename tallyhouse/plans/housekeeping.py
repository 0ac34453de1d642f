"""Find unreferenced data left in a table store by earlier commits."""

from pyspark.sql import SparkSession

from tallyhouse.sources.files import SharedPath
from tallyhouse.sources.store import TableStore
from tallyhouse.sources.warehouse import is_part


def list_unreferenced_folders(spark: SparkSession, folder: str) -> list[str]:
    """List the subfolders that no current table version references.

    They are safe to delete once all jobs and queries that started before this call have finished.
    """
    store = TableStore(spark, folder)
    root = SharedPath(spark, folder)
    unreferenced_paths = []
    for table_name in store.committed_names():
        referenced_paths = set(store.version(table_name).paths)
        referenced_parents = {path.rpartition("/")[0] for path in referenced_paths}
        for write_dir in (root / table_name).children():
            partition_dirs = filter(is_part, SharedPath(spark, write_dir).children())
            unreferenced_paths += sorted(
                set(partition_dirs if write_dir in referenced_parents else [write_dir])
                - referenced_paths
            )
    return unreferenced_paths
