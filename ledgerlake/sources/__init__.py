"""Raw extracts, the table catalog and file stores."""

from ledgerlake.sources.catalog import (Layers, ensure_layers, ensure_namespace, list_tables,
                                        overwrite_table, promote_staging, publish_view, qualified,
                                        quote, read_table, table_exists, table_inventory,
                                        write_staging)
from ledgerlake.sources.raw import RawLedger, raw_path, read_raw

__all__ = [
    "Layers", "RawLedger", "ensure_layers", "ensure_namespace", "list_tables",
    "overwrite_table", "promote_staging", "publish_view", "qualified", "quote", "raw_path", "read_raw",
    "read_table", "table_exists", "table_inventory", "write_staging",
]
