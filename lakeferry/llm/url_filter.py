"""Allow or block URLs using rules and a domain blocklist, without joining or shuffling pages.

Each URL is expanded into lookup keys that combine its host suffixes with its path prefixes. The
keys of all pages form the universe of a Bloom filter cascade, which provides an exact membership
test against the rules and the blocklist.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    coalesce,
    col,
    collect_set,
    concat,
    left,
    lit,
    octet_length,
    regexp_extract,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring,
    substring_index,
    transform,
    when,
)

from lakeferry.llm.bloom_cascade import KEYS_PER_CASCADE, filter_listed_keys
from lakeferry.llm.columns import ascii_lower, long_array, unique_column_name

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
# Matches user info, trailing dots and the port, none of which change the domain.
_HOST_CLEANUP_PATTERN = r"(?s)^.*@|(?<!\.)\.*+(:\d*+)?\z"

# The key prefix encodes the entry type. Block rules sort after allow rules, so they win ties.
_ALLOW, _BLOCK, _DOMAIN = "+", "-", "@"


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    blocked_domains: DataFrame,
    keys_per_cascade: int = KEYS_PER_CASCADE,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` columns based on each page's ``url``.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#``, with A-Z lowercased. The
    path continues up to ``?`` or ``#``. Both are empty if the URL is null or has no ``://``.

    ``rules`` has ``host``, ``path`` and ``verdict`` (allow or block). A rule matches its host and
    all subdomains when its path is a prefix of the page's path. The longest match wins, with block
    rules winning ties, and ``rule`` holds its concatenated host and path. If no rule matches,
    ``rule`` is null and the page is blocked only if its host equals or is a subdomain of a ``host``
    in ``blocked_domains``, ignoring user info, port and trailing dots.

    Entries that cannot match any URL are ignored: those whose host is null, empty or contains a
    slash, or whose non-empty path does not start with a slash. Rules with any other verdict are
    also ignored, and a null rule path is treated as empty. Returns one row per input page,
    overwriting existing columns with the same names as the added ones.
    """
    entries_df = _entries(rules, blocked_domains)
    # A key can only match if some entry has the same host label count and path length.
    path_lengths = sort_array(collect_set(F.length("path")))
    key_specs_df = entries_df.groupBy("kind", size(split("host", r"\."))).agg(
        path_lengths
    )
    key_arrays = [_build_lookup_keys(*spec) for spec in sorted(key_specs_df.collect())]
    keys_col = unique_column_name(pages, "keys")
    keyed_df = pages.withColumns(
        {"host": ascii_lower(_extract_url_part(1)), "path": _extract_url_part(2)}
    )
    keyed_df = keyed_df.withColumn(
        keys_col, concat(array().cast("array<string>"), *key_arrays)
    )
    entry_keys_df = entries_df.select(concat("kind", "host", "path").alias("key"))
    matches_df = filter_listed_keys(keyed_df, keys_col, entry_keys_df, keys_per_cascade)

    def precedence(key: Column) -> Column:
        return struct(~key.startswith(_DOMAIN), F.length(key), key.alias("key"))

    best_match_df = matches_df.withColumn(
        keys_col, array_max(transform(keys_col, precedence))["key"]
    )
    kind = substring(keys_col, 1, 1)
    return best_match_df.withColumns(
        {
            "rule": when(kind != _DOMAIN, substr(keys_col, lit(2))),
            "verdict": when(kind != _ALLOW, "block").otherwise("allow"),
        }
    ).drop(keys_col)


def _build_lookup_keys(kind: str, num_labels: int, path_lengths: list[int]) -> Column:
    """Build keys from the last ``num_labels`` host labels and path prefixes of ``path_lengths``."""
    host = (
        regexp_replace("host", _HOST_CLEANUP_PATTERN, "")
        if kind == _DOMAIN
        else col("host")
    )
    host_key = concat(lit(kind), substring_index(host, ".", -num_labels))
    valid_lengths = F.filter(
        long_array(path_lengths), lambda length: length <= octet_length("path")
    )
    return transform(
        valid_lengths, lambda length: concat(host_key, left("path", length))
    )


def _extract_url_part(group: int) -> Column:
    return coalesce(regexp_extract("url", _HOST_AND_PATH_PATTERN, group), lit(""))


def _entries(rules: DataFrame, blocked_domains: DataFrame) -> DataFrame:
    host = ascii_lower(col("host")).alias("host")
    kind = when(col("verdict") == "allow", _ALLOW).when(
        col("verdict") == "block", _BLOCK
    )
    rule_entries_df = rules.select(
        kind.alias("kind"), host, coalesce("path", lit("")).alias("path")
    )
    entries_df = rule_entries_df.union(
        blocked_domains.select(lit(_DOMAIN), host, lit(""))
    )
    is_valid = col("host").rlike(r"^[^/]+\z") & substring("path", 1, 1).isin("", "/")
    return entries_df.filter(col("kind").isNotNull() & is_valid)
