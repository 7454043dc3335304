"""Every query by name. Each takes a session and the location of its tables."""

from shelfstar.plans.analysis.books import (
    books_in_several_categories,
    dearest_books,
    shared_titles,
)
from shelfstar.plans.analysis.categories import (
    category_overlap,
    rating_profile,
    stock_value_by_category,
)
from shelfstar.plans.analysis.estimates import (
    approx_books_seen,
    approx_frequent_titles,
    approx_price_quantiles,
    approx_titles_per_category,
)
from shelfstar.plans.crawl.monitoring import (
    crawl_changes,
    encoding_damage,
    fetch_health,
    listing_chain_ends,
    missing_pages,
    shadowed_pages,
    unreached_pages,
)
from shelfstar.plans.crawl.navigation import (
    crawl_sightings,
    extract_categories,
    extract_product_links,
    walk_pagination,
)
from shelfstar.plans.crawl.pages import (
    decode_pages,
    element_text,
    extract_attribute_rows,
    extract_products,
)
from shelfstar.plans.learning.categories import suggest_categories
from shelfstar.plans.learning.prices import estimate_missing_prices
from shelfstar.plans.loads.drills import (
    ingest_resume,
    star_load_atomic,
    star_load_resume,
)
from shelfstar.plans.loads.records import (
    load_book,
    load_bridge,
    load_scraped_records,
    resolve_ids,
    upsert_latest_books,
)
from shelfstar.plans.loads.repairs import dedupe_facts, star_sync
from shelfstar.plans.loads.strict import ingest_stop_on_error
from shelfstar.plans.quality.scraping import (
    attribute_census,
    conflicting_upcs,
    silent_defaults_audit,
    value_formats,
)
from shelfstar.plans.quality.warehouse import (
    price_outliers,
    reconcile_store_star,
    stale_book_values,
    uncategorized_books,
)
from shelfstar.plans.records.cleaning import (
    clean_products,
    pivot_attributes,
    product_rejects,
)
from shelfstar.plans.records.sightings import (
    cheapest_shop_per_book,
    first_sighting_per_upc,
    link_reissued_books,
    price_history,
)
from shelfstar.plans.records.snapshots import daily_stock_snapshots
from shelfstar.streaming.crawls import (
    stream_extract_products,
    stream_fetch_health,
    stream_ingest_crawls,
)
from shelfstar.streaming.records import stream_current_offers, stream_load_books

_ALL_QUERIES = (
    # Pages and crawls
    decode_pages,
    element_text,
    extract_categories,
    extract_product_links,
    walk_pagination,
    crawl_sightings,
    extract_products,
    extract_attribute_rows,
    fetch_health,
    missing_pages,
    unreached_pages,
    crawl_changes,
    listing_chain_ends,
    encoding_damage,
    shadowed_pages,
    # Scraped records
    pivot_attributes,
    clean_products,
    product_rejects,
    first_sighting_per_upc,
    price_history,
    cheapest_shop_per_book,
    link_reissued_books,
    daily_stock_snapshots,
    ingest_stop_on_error,
    ingest_resume,
    load_scraped_records,
    star_load_resume,
    star_load_atomic,
    resolve_ids,
    load_book,
    load_bridge,
    upsert_latest_books,
    dedupe_facts,
    star_sync,
    shared_titles,
    books_in_several_categories,
    dearest_books,
    stock_value_by_category,
    rating_profile,
    category_overlap,
    approx_titles_per_category,
    approx_price_quantiles,
    approx_books_seen,
    approx_frequent_titles,
    attribute_census,
    silent_defaults_audit,
    stale_book_values,
    reconcile_store_star,
    uncategorized_books,
    price_outliers,
    value_formats,
    conflicting_upcs,
    # Models
    suggest_categories,
    estimate_missing_prices,
    # Streams
    stream_ingest_crawls,
    stream_extract_products,
    stream_load_books,
    stream_current_offers,
    stream_fetch_health,
)
QUERIES = {query.__name__: query for query in _ALL_QUERIES}
