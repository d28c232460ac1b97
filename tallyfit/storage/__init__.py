"""Storage for job outputs and intermediate data."""

from tallyfit.storage.table import OutputFolder, Table
from tallyfit.storage.workspace import (
    cached,
    checkpoint,
    checkpoint_measured,
    shared_folder,
)

__all__ = [
    "OutputFolder",
    "Table",
    "cached",
    "checkpoint",
    "checkpoint_measured",
    "shared_folder",
]
