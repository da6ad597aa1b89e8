"""Reading raw exports and reading and writing warehouse tables."""

from starmart.sources.raw import RawTables, TABLE_ORDER, stream_path
from starmart.sources.storage import path_exists, scratch_dir, write_table

__all__ = ["RawTables", "TABLE_ORDER", "stream_path", "path_exists", "scratch_dir", "write_table"]
