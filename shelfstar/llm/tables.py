"""Input table definitions for the corpus queries."""

from __future__ import annotations

from shelfstar.model import Table

DOCUMENTS = Table(
    "documents",
    {
        "doc_id": "bigint",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "bigint",
    },
    key=("doc_id",),
)
LABELS = Table("labels", {"doc_id": "bigint", "quality": "int"}, key=("doc_id",))
