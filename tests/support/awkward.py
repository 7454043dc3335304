"""A small synthetic catalogue of edge cases and deliberately malformed data."""

from shelfstar.model import (
    BOOK,
    BOOK_CATEGORY,
    CATEGORY,
    CRAWLS,
    DIM_BOOK,
    DIM_CATEGORY,
    FACT_BOOK,
    PAGE_FETCHES,
    RAW_PRODUCTS,
    WEB_PAGES,
)
from tests.support.samples import (
    SHOP_URL,
    at,
    attributes,
    fetches,
    home_page,
    listing_page,
    product_page,
    make_record,
)

LARGE_ID = 2**62
MALL_URL = "https://mall.example/books/"
LONG_NAME = "é" * 256
MAX_PRICE = "9999999999.99"

_FIRST_CRAWL = {
    "": home_page(
        ("Travel", "travel/index.html"),
        ("No target", None),
        (" Poetry&nbsp;", "poetry/index.html"),
        ("Travel", "trips/index.html"),
        ("Same pages", "travel/index.html"),
        ("Inner index", "index.html/x/index.html"),
        ("No index", "list?c=1&amp;p="),
        ("Nested", "travel/far/index.html"),
        ("Lost", "lost/index.html"),
        ("", "empty/index.html"),
    ),
    "travel/index.html": listing_page(
        "atlas", None, "bridges", "atlas", next_page="2.html"
    ),
    "travel/2.html": listing_page("compass", next_page="far/index.html"),
    "travel/far/index.html": listing_page("echo", next_page="2.html"),
    "travel/far/2.html": listing_page("latin", next_page="index.html"),
    "poetry/index.html": listing_page(
        "compass", "no-title", "fog", "gone", next_page="index.html"
    ),
    "trips/index.html": listing_page(
        "atlas-again", "bad-price", "blank", next_page="missing.html"
    ),
    "index.html/x/index.html": listing_page("no-cell", next_page="2.html"),
    "/x/2.html": '<li class="next"><a>soon</a></li>'
    + listing_page("fog", next_page="3.html"),
    "/x/3.html": listing_page("orphan"),
    "list?c=1&p=": listing_page("bad-reviews", "bad-stock", "gone", next_page="2"),
    "list?c=1&p=2": listing_page("long-upc", "no-rating", "no-tax", next_page=""),
    "lost/index.html": None,
    "empty/index.html": "",
    "catalogue/atlas": "\ufeff" + product_page("Atlas", "u1"),
    "catalogue/atlas-again": product_page("Atlas, second", "u1", price="£99.00"),
    "catalogue/bridges": product_page(
        "B <b>ridg</b> es &amp; Co", "new-2", tax="£1.005"
    ),
    "catalogue/compass": product_page("Compass", "new-3", price="25,00 £"),
    "catalogue/echo": product_page("Echo", "", availability="In stock"),
    "catalogue/fog": product_page("Echo", "U1", price="free"),
    "catalogue/latin": product_page("Café", "new-4").encode("latin-1"),
    "catalogue/orphan": product_page("Orphan", "new-5"),
    "catalogue/blank": "",
    "catalogue/no-title": product_page("", "x").replace("h1", "h2"),
    "catalogue/no-rating": product_page("X", "x").replace(" Three", ""),
    "catalogue/no-cell": product_page("X", "x").replace("<td>0</td>", ""),
    "catalogue/no-tax": product_page("X", "x").replace(">Tax<", ">VAT<"),
    "catalogue/bad-price": product_page("X", "x", price="1.2.3"),
    "catalogue/bad-reviews": product_page("X", "x", reviews="many"),
    "catalogue/bad-stock": product_page(
        "X", "x", availability="(2147483648 available)"
    ),
    "catalogue/long-upc": product_page("X", "x" * 256),
}
_LATER_CRAWL = {
    "": home_page(("Poetry", "verse/index.html"), (LONG_NAME, "long/index.html")),
    "verse/index.html": listing_page("compass", "atlas"),
    "long/index.html": listing_page("ghost"),
    "catalogue/compass": product_page("Compass", "new-3", price="£25.00"),
    "catalogue/atlas": product_page("Atlas", "u1", price="£9.00", tax="£1.00"),
    "catalogue/ghost": product_page(
        "📚 Ghost", "new-6", price=MAX_PRICE, tax=MAX_PRICE
    ),
}
_BROKEN_PAGINATION_CRAWL = {
    "": home_page(("Maps", "maps/index.html"), ("Poetry", "verse/index.html")),
    "maps/index.html": listing_page("compass", next_page="2.html"),
    "verse/index.html": listing_page("compass"),
    "catalogue/compass": product_page("Compass", "new-3", price="£7.00"),
}
_FETCHES = [
    *fetches(LARGE_ID, 1, {"catalogue/atlas": None, "lost/index.html": None}),
    *fetches(LARGE_ID, 100, _FIRST_CRAWL),
    *fetches(
        LARGE_ID,
        200,
        {"catalogue/blank": product_page("Late", "late"), "": "<p>Down</p>"},
    ),
    *fetches(2, LARGE_ID, _LATER_CRAWL),
    *fetches(3, 300, {"catalogue/atlas": product_page("Atlas", "u1")}, MALL_URL),
    *fetches(5, 400, _BROKEN_PAGINATION_CRAWL, MALL_URL),
    *fetches(99, 500, _LATER_CRAWL),
    {**fetches(3, 600, {"": None}, MALL_URL)[0], "status": None, "plain_http": None},
    {
        **fetches(3, 601, {"x": "<h1>Gone</h1>"}, MALL_URL)[0],
        "status": 404,
        "plain_http": True,
    },
]

_RECORDS = [
    make_record(1, attributes("u1", price="£12.00")),
    make_record(
        2, attributes("u1", price="£11.00"), seen_at=at(1, 1), category_name="Poetry"
    ),
    make_record(3, attributes("u1", price="£12.00"), seen_at=at(3)),
    make_record(4, attributes("u1", price="£12.00"), seen_at=at(2)),
    make_record(5, attributes("u1", price="£11.00", tax="£1.00"), host="mall.example"),
    make_record(6, attributes("u1", price="£1.00"), host="sold.example"),
    make_record(7, attributes("u1", availability="Out of stock"), host="sold.example"),
    make_record(
        8, attributes("U1", price="51,77", tax="-£3", availability="In stock"), url="a"
    ),
    make_record(
        9, attributes("", price="free", tax="", reviews=" +7 "), url="a", title=""
    ),
    make_record(
        10,
        attributes("", price=".5", tax="7."),
        url="b",
        rating_class="Two star-rating",
    ),
    make_record(
        11,
        attributes("📚", price="1.005"),
        url="b",
        rating_class="\nstar-rating\xa0Five x",
    ),
    make_record(
        12, attributes("\uffee", reviews="-0"), url="c", category_name="travel"
    ),
    make_record(13, attributes("𝄞" * 255, price=MAX_PRICE, tax=MAX_PRICE), url="c"),
    make_record(
        14, [("Tax", "x.x.x"), *attributes("u2"), ("Notes", "")], seen_at=at(-40)
    ),
    make_record(15, attributes("u3", availability="(01 available) (9 available)")),
    make_record(
        20,
        attributes("u9"),
        title=None,
        category_name="Only rejects",
        category_url=None,
    ),
    make_record(
        21, attributes("u9"), rating_class="star-rating", category_name="Only rejects"
    ),
    make_record(22, attributes("u9"), rating_class=None),
    make_record(23, [*attributes("u9"), None]),
    make_record(24, [*attributes("u9"), (None, "x")]),
    make_record(25, [*attributes("u9"), ("UPC", None)]),
    make_record(26, None, host="bare.example"),
    make_record(27, []),
    make_record(28, [("Upc", "u9"), *attributes("u9")[1:]]),
    make_record(29, attributes("u9", price=".")),
    make_record(30, attributes("u9", tax="9999999999.995")),
    make_record(31, attributes("u9", reviews="1.0")),
    make_record(32, attributes("u9", reviews="2147483648")),
    make_record(33, attributes("u9", availability="(2147483648 available)")),
    make_record(34, attributes("x" * 256)),
    make_record(35, attributes("u9"), description="Valid at last."),
]

TABLES = {
    CRAWLS: [
        (LARGE_ID, SHOP_URL, at(1)),
        (2, SHOP_URL, at(15)),
        (3, MALL_URL, at(15)),
        (4, SHOP_URL, at(15)),
        (5, MALL_URL, at(20)),
    ],
    PAGE_FETCHES: _FETCHES[::-1] + _FETCHES[::3],
    RAW_PRODUCTS: _RECORDS[::-1] + _RECORDS[::3],
    WEB_PAGES: [
        (
            1,
            "a",
            "<H1> Old <b>tin</b> cup </h1></h1><h1><!-- <h1>no</h1> --></h1><h1>a<h1>b",
        ),
        (
            2,
            "b",
            "<nav><ul><li><a title='>'>1 < 2<br>&nbsp;x</a><li><a><script>'</a>'</script>y",
        ),
        (3, None, None),
        (4, "d", ""),
    ],
    CATEGORY: [
        (1, "Travel", None),
        (2, "Poetry", "p"),
        (3, LONG_NAME, ""),
        (LARGE_ID, "poetry ", "q"),
    ],
    BOOK: [
        (1, "u1", "Atlas", "Maps.", "10.00", "0.00", "In stock", 5, 1, 3),
        (2, "u2", "Atlas", "", "9.00", "1.00", None, 5, 0, None),
        (3, "u3", None, None, None, None, None, None, None, None),
        (
            4,
            "u4",
            " 📚\n\x00' ",
            "word " * 20_000,
            MAX_PRICE,
            MAX_PRICE,
            "",
            2**31 - 1,
            2,
            5,
        ),
        (5, "u5", "Stranded", None, "0.00", "0.00", "", 0, 0, 1),
        (-6, "u6", "", None, "-0.01", "0.00", "", 1, 0, 1),
        (LARGE_ID, LONG_NAME, "Unlinked", None, "1.00", None, "", 1, 0, 1),
    ],
    BOOK_CATEGORY: [
        (1, 1),
        (1, LARGE_ID),
        (2, 1),
        (2, 2),
        (2, 8),
        (3, 2),
        (4, 3),
        (4, 1),
        (-6, 2),
        (5, 8),
        (5, LARGE_ID + 5),
        (LARGE_ID + 7, 1),
    ],
    DIM_CATEGORY: [
        (10, 1, "Travel", "old"),
        (11, 2, "Poetry", None),
        (12, 8, "Travel", None),
        (13, 9, None, None),
        (14, 10, None, None),
        (15, 11, "Empty", None),
    ],
    DIM_BOOK: [
        (20, 1, "u1", "Atlas", None),
        (21, 2, None, "Atlas", None),
        (22, 3, "u3", None, None),
        (23, 70, LONG_NAME, None, None),
        (24, 71, "u71", "", None),
        (LARGE_ID, 72, "u72", "", None),
        (26, 73, "u73", "No facts", None),
    ],
    FACT_BOOK: [
        (1, 20, 10, "10.00", "0.00", 5, 1, 3),
        (2, 20, 10, "10.00", "0.00", 5, 1, 3),
        (3, 21, 10, "9.00", "1.00", 5, 0, None),
        (4, 21, 10, "900.00", "1.00", None, 0, None),
        (5, 21, 12, "9.00", "1.00", 5, 0, None),
        (6, 22, 11, None, None, None, None, None),
        (7, 23, 13, None, "1.00", 0, None, 0),
        (8, 24, 11, "1.00", "0.00", 0, 3, 2),
        (9, LARGE_ID, 12, MAX_PRICE, MAX_PRICE, 2**31 - 1, 2**31 - 1, 2),
        (10, None, 11, "0.10", "0.00", 0, 1, 1),
        (11, None, 11, "0.09", "0.00", 0, 1, 1),
        (12, LARGE_ID + 9, 11, "10.00", "0.00", 0, 1, 1),
        (13, LARGE_ID + 9, 11, "10.01", "0.00", 0, 1, 1),
        (14, 20, None, "3.00", "0.00", 1, 1, 1),
        (15, 20, 90, "3.00", "0.00", 1, 1, 1),
        (16, 20, 14, "-0.50", "0.00", 1, 1, 1),
        (LARGE_ID, None, None, None, None, None, None, None),
    ],
}
