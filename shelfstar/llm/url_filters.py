"""Allow or block URLs with pattern rules, using only built-in Spark functions.

Testing every rule against every URL would require a cross join. Instead, each rule is indexed by
the least frequent of the tokens that a matching URL must contain. An equi-join on each URL's
tokens then finds a few candidate rules, and only their regular expressions are evaluated.

Rules have the form ``host/path``. The host matches itself and all subdomains, or any host if
empty, and the path matches as a prefix. ``*`` matches any characters within the host or the path,
and a trailing ``$`` anchors the end of the path. Only host matching is case-insensitive.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    coalesce,
    col,
    concat,
    explode,
    isnull,
    length,
    lit,
    raise_error,
    regexp_extract_all,
    regexp_like,
    regexp_replace,
    replace,
    size,
    struct,
    substr,
    substring_index,
    when,
)

from shelfstar.llm.columns import ascii_lower, row_key, url_host, url_path
from shelfstar.operators.joins import look_up
from shelfstar.sources.scratch import materialize

ALLOW, BLOCK = "allow", "block"
_TOKEN = r"[A-Za-z0-9]++"
# Skip tokens next to a wildcard or the rule's unanchored end, as they may match part of a URL token.
_WHOLE_TOKEN = rf"(?<![A-Za-z0-9*]){_TOKEN}(?=[^*])"
# Added to every URL so that rules without a whole token are still evaluated.
_CATCH_ALL_TOKEN = ""


def index_rules(rules: DataFrame, addresses: DataFrame) -> DataFrame:
    """Index each ``rule``, with its ``action`` and ``regex``, by its least frequent ``token``.

    Frequencies are computed over all ``addresses``, whose ``address`` column holds host and path.
    Rows with a null rule or action are ignored; any action but ``allow`` or ``block`` is an error.
    """
    rule, action = col("rule"), col("action")
    host = ascii_lower(substring_index(rule, "/", 1))
    path = substr(rule, length(host) + 1)
    unknown_action_error = raise_error(
        concat(lit("A URL rule has the unknown action "), action)
    )
    pattern = concat(host, when(path == "", "/").otherwise(path))
    tokens = array_distinct(regexp_extract_all(pattern, lit(_WHOLE_TOKEN), 0))
    index_tokens = when(size(tokens) > 0, tokens).otherwise(lit([_CATCH_ALL_TOKEN]))
    rule_tokens = materialize(
        rules.dropna(subset=["rule", "action"]).select(
            rule,
            when(action.isin(ALLOW, BLOCK), action)
            .otherwise(unknown_action_error)
            .alias("action"),
            _build_rule_regex(host, path).alias("regex"),
            explode(index_tokens).alias("token"),
        )
    )
    token_counts = (
        addresses.select(_url_tokens(col("address")).alias("token"))
        .groupBy("token")
        .count()
    )
    sort_key = struct(coalesce("count", lit(0)), -length("token"), "token")
    rule_token_counts = look_up(
        rule_tokens,
        token_counts.join(rule_tokens, "token", "left_semi"),
        "token",
        "left",
    )
    return rule_token_counts.groupBy("rule", "action", "regex").agg(
        F.min(sort_key)["token"].alias("token")
    )


def _build_rule_regex(host: Column, path: Column) -> Column:
    """Build the regex that matches a rule against a URL's concatenated host and path."""

    def glob_to_regex(pattern: Column, wildcard_regex: str) -> Column:
        escaped = regexp_replace(pattern, r"[\p{Punct}&&[^*]]", r"\\$0")
        return replace(escaped, lit("*"), lit(wildcard_regex))

    host_regex = concat(lit(r"(?:[^/]*\.)?"), glob_to_regex(host, "[^/]*"))
    return concat(
        lit(r"(?s)\A"),
        when(host == "", "[^/]*").otherwise(host_regex),
        lit("(?![^/])"),
        glob_to_regex(regexp_replace(path, r"\$\z", ""), ".*"),
        when(path.endswith("$"), r"\z").otherwise(""),
    )


def _url_tokens(address: Column) -> Column:
    tokens = array_distinct(regexp_extract_all(address, lit(_TOKEN), 0))
    return explode(array_append(tokens, _CATCH_ALL_TOKEN))


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    default: str = ALLOW,
    id_column: str = "page_id",
    url_column: str = "url",
    fallback: DataFrame | None = None,
) -> DataFrame:
    """Allow or block each URL using the longest match in ``rules`` (``rule``, ``action``).

    Ties are broken by preferring block rules, then by code point order. A URL that is null or
    lacks ``://`` has an empty host and path. Each row is evaluated on its own URL, regardless of
    id. ``fallback`` rules use the same index and precedence, but apply only to URLs with no match
    in ``rules`` and are not reported in the ``rule`` column.

    Returns:
        One row per input row: its id, ``host``, ``path``, the best matching ``rule`` or null, and
        ``verdict``: that rule's action, else the best matching fallback's, else ``default``.
    """
    url = col(url_column)
    url_parts = url_host(url).alias("host"), url_path(url).alias("path")
    urls = pages.select(row_key(col(id_column), url).alias("key"), *url_parts)
    addresses = urls.select("key", concat("host", "path").alias("address"))
    rules = rules.select("rule", "action")
    all_rules = (
        rules if fallback is None else rules.union(fallback.select("rule", "action"))
    )
    primary_rules = rules.distinct().withColumn("name", col("rule"))
    rule_index = materialize(
        index_rules(all_rules, addresses).join(
            primary_rules, ["rule", "action"], "left"
        )
    )
    candidates = addresses.withColumn("token", _url_tokens(col("address"))).join(
        rule_index, "token"
    )
    precedence = struct(
        isnull("name"), -length("rule"), col("action") == ALLOW, "name", "action"
    )
    matches = candidates.filter(regexp_like("address", "regex"))
    best_matches = matches.groupBy("key").agg(F.min(precedence).alias("winner"))
    return urls.join(best_matches, "key", "left").select(
        col("key.id").alias(id_column),
        "host",
        "path",
        col("winner.name").alias("rule"),
        coalesce("winner.action", lit(default)).alias("verdict"),
    )
