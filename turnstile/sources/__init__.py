"""Reading and writing the tables the jobs work on."""

from turnstile.sources.tables import (
    read_versioned,
    SCHEMAS,
    read_csv,
    read_table,
    replace_table,
    rewrite_table,
    work_dir,
)

__all__ = ["read_versioned", "SCHEMAS", "read_csv", "read_table", "replace_table", "rewrite_table", "work_dir"]
