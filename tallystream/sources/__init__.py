"""Input tables: explicit schemas and readers."""

from tallystream.sources.tables import (
    SCHEMAS,
    read_table,
    read_rating_log,
    read_titles,
)

__all__ = ["SCHEMAS", "read_table", "read_rating_log", "read_titles"]
