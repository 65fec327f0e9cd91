"""Input tables: declared schemas, loaders and ingestion jobs."""

from kitmetrics.sources.schemas import SCHEMAS
from kitmetrics.sources.tables import load, load_many, table_path

__all__ = ["SCHEMAS", "load", "load_many", "table_path"]
