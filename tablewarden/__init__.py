"""Access entitlements and column masking for a data warehouse, as Spark jobs."""

from tablewarden.functions.masks import MaskRegistry
from tablewarden.operators.column_masks import TableMasks, mask_columns
from tablewarden.operators.viewers import TableViewers
from tablewarden.session import build_session
from tablewarden.sources.warehouse import Warehouse

__all__ = [
    "MaskRegistry",
    "TableMasks",
    "TableViewers",
    "Warehouse",
    "build_session",
    "mask_columns",
]
