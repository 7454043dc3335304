"""In-memory reference implementation of the normalized store, loaded row by row."""

from __future__ import annotations

from collections import defaultdict
from itertools import count

from shelfstar.model import BOOK, BOOK_CATEGORY, CATEGORY
from tests.support.plain_archive import get_reference_archive
from tests.support.tables import read_rows


class ReferenceStore:
    """The store after loading a location's crawls. Tables not in ``existing_tables`` start empty."""

    def __init__(self, location: str, existing_tables: tuple = ()) -> None:
        rows = defaultdict(
            list, {table: read_rows(location, table) for table in existing_tables}
        )
        self.categories = {
            row["name"]: {**row, "is_new": False} for row in rows[CATEGORY]
        }
        self.books = {row["upc"]: {**row, "is_new": False} for row in rows[BOOK]}
        self.links = {
            (row["book_id"], row["category_id"]): False for row in rows[BOOK_CATEGORY]
        }
        category_ids = _next_ids(rows[CATEGORY] + rows[BOOK_CATEGORY], "category_id")
        book_ids = _next_ids(rows[BOOK] + rows[BOOK_CATEGORY], "book_id")

        archive = get_reference_archive(location)
        for entry in archive.menu_entries():
            if entry["name"] not in self.categories:
                generated_fields = {"category_id": next(category_ids), "is_new": True}
                self.categories[entry["name"]] = entry | generated_fields
        for page in archive.loadable():
            if page["upc"] not in self.books:
                self.books[page["upc"]] = page | {
                    "book_id": next(book_ids),
                    "is_new": True,
                }
            book = self.books[page["upc"]]
            category = self.categories[page["category_name"]]
            self.links.setdefault((book["book_id"], category["category_id"]), True)

    def tables(self) -> dict:
        """Return the category, book and link rows, keyed by table."""
        return {
            CATEGORY: list(self.categories.values()),
            BOOK: list(self.books.values()),
            BOOK_CATEGORY: [dict(zip(BOOK_CATEGORY.key, pair)) for pair in self.links],
        }

    def linked_books(self) -> list[dict]:
        """Return the links inner-joined to their books and categories."""
        books = {book["book_id"]: book for book in self.books.values()}
        categories = {
            category["category_id"]: category for category in self.categories.values()
        }
        return [
            {
                **books[book_id],
                "category_id": category_id,
                "category_name": categories[category_id]["name"],
                "category_url": categories[category_id]["url"],
                "new_book": books[book_id]["is_new"],
                "new_category": categories[category_id]["is_new"],
                "new_link": is_new,
            }
            for (book_id, category_id), is_new in self.links.items()
            if book_id in books and category_id in categories
        ]


def _next_ids(rows: list[dict], column: str) -> count:
    return count(max((row[column] for row in rows), default=0) + 1)
