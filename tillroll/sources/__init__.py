"""Raw export readers and model table writers."""

from tillroll.sources.documents import DocumentExports, write_documents
from tillroll.sources.exports import (
    Exports,
    import_documents,
    in_table_order,
    read_brand_documents,
    read_receipt_documents,
    read_table,
    read_user_documents,
    table_path,
)
from tillroll.sources.sinks import checkpoint_root, cut_lineage, job_folder, stage, warehouse_root, write_table

__all__ = [
    "DocumentExports",
    "Exports",
    "checkpoint_root",
    "cut_lineage",
    "import_documents",
    "in_table_order",
    "job_folder",
    "read_brand_documents",
    "read_receipt_documents",
    "read_table",
    "read_user_documents",
    "stage",
    "table_path",
    "warehouse_root",
    "write_documents",
    "write_table",
]
