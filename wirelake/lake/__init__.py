"""Table storage: partitioned directories written by Spark, with an audit record per write.

Plain files are not transactional, so each table type uses a write strategy that is safe for it:

* `Table` is overwritten in place, in full or by date partition. Use it for rebuildable data.
* `AppendTable` adds one directory per batch, including reloads and compactions.
* `VersionedTable` adds one directory per merge, superseding earlier versions of its partitions.

Only one application may write to a table at a time.
"""

from wirelake.lake.batches import AppendTable, VersionedTable
from wirelake.lake.layout import Lake
from wirelake.lake.tables import Table

__all__ = ["AppendTable", "Lake", "Table", "VersionedTable"]
