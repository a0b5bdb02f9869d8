"""Reading the warehouse tables and writing results."""

from carestar.sources.warehouse import Warehouse, load_warehouse, read_table

__all__ = ["Warehouse", "load_warehouse", "read_table"]
