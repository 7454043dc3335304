"""Extraction rules for the page layout shared by all shops."""

from shelfstar.functions.markup import Field, ExtractionRule

_TEXT, _HREF = Field(), Field(attribute="href")

# CSS selectors for the home, listing and product pages.
MENU = ExtractionRule(
    "div.side_categories ul li ul li a", {"name": _TEXT, "href": _HREF}
)
PRODUCT_LINKS = ExtractionRule("article.product_pod h3 a", {"href": _HREF})
NEXT_LINK = ExtractionRule("li.next a", {"href": _HREF}, first=True)
TITLE = ExtractionRule("h1", {"text": _TEXT}, first=True)
DESCRIPTION = ExtractionRule("#product_description ~ p", {"text": _TEXT}, first=True)
RATING = ExtractionRule(
    "p.star-rating", {"classes": Field(attribute="class")}, first=True
)
ATTRIBUTE_ROWS = ExtractionRule(
    "table.table.table-striped tr", {"k": Field(inner="th"), "v": Field(inner="td")}
)

NAVIGATION_RULES = {
    "menu": MENU,
    "product_links": PRODUCT_LINKS,
    "next_link": NEXT_LINK,
}
PRODUCT_RULES = {
    "title": TITLE,
    "description": DESCRIPTION,
    "rating_class": RATING,
    "attrs": ATTRIBUTE_ROWS,
}
