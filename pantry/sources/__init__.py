"""Reading and writing the stored tables, uploads and change batches."""

from pantry.sources.tables import Tables, claims_once
from pantry.sources.files import load_csv, upload_from_csv, write_table

__all__ = ["Tables", "claims_once", "load_csv", "upload_from_csv", "write_table"]
