"""Detect benchmark contamination in training documents, and remove the spans or whole documents.

Both sides are tokenized into words: runs of digits, ASCII letters (lowercased) and non-ASCII
characters. The benchmark n-grams are hashed and broadcast. Every window of every document is looked
up by hash, and matches are verified by comparing the words. Only matches are shuffled.

In all functions a null text has no words, items without words match nothing, and an empty
benchmark leaves every document clean. The result depends only on the text, so duplicate rows and
null ids need no special handling. An item with a null id still matches words, but is omitted from
``item_ids``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_contains,
    array_distinct,
    array_join,
    array_prepend,
    arrays_zip,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    flatten,
    get,
    least,
    lit,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    sequence,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from lakeferry.functions.names import let
from lakeferry.llm.columns import ascii_lower, join_lookup, unique_column_name
from lakeferry.operators.frames import with_columns_once
from lakeferry.operators.joins import lookup_join, prefilter_by_keys
from lakeferry.operators.sizing import fits_broadcast
from lakeferry.sources.scratch import materialize

WINDOW = 10

# Non-alphanumeric ASCII, listed one by one: Java regex uses a lookup table for single characters
# but tests ranges sequentially.
_SEPARATORS = "".join(
    rf"\x{code:02X}" for code in range(128) if not chr(code).isalnum()
)
_WORD = f"[^{_SEPARATORS}]+"


def mark_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW
) -> DataFrame:
    """Annotate ``docs`` with the overlap of their ``text`` and ``benchmark`` (``item_id``, ``text``).

    Each item is split into n-grams of ``window`` words; a shorter item is a single n-gram. These
    columns are added, replacing any of the same name: ``n_words``, ``n_hit`` (the number of matched
    words), ``spans`` (the zero-based first and last word index of each matched span) and
    ``item_ids`` (the matching ids as sorted strings).
    """
    marked_df, overlap_col = _with_overlap(docs, benchmark, window)
    overlap = col(overlap_col)
    return marked_df.withColumns(
        {
            "n_words": zeroifnull(regexp_count("text", lit(_WORD))).cast("bigint"),
            "n_hit": zeroifnull(overlap["n_hit"]).cast("bigint"),
            "spans": coalesce(overlap["spans"], array()),
            "item_ids": coalesce(overlap["item_ids"], array()),
        }
    ).drop(overlap_col)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW
) -> DataFrame:
    """Return the rows of ``docs`` that contain no benchmark n-gram."""
    marked_df, overlap_col = _with_overlap(docs, benchmark, window)
    return marked_df.filter(col(overlap_col).isNull()).drop(overlap_col)


def remove_contaminated_spans(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW
) -> DataFrame:
    """Remove matched words and their trailing separators, leaving all other text unchanged."""
    marked_df, overlap_col = _with_overlap(docs, benchmark, window)

    def concat_clean_tokens(tokens: Column) -> Column:
        spans = col(overlap_col)["spans"]
        starts = array_prepend(transform(spans["last"], lambda last: last + 1), 0)
        ends = array_append(spans["first"], size(tokens))
        clean_slices = zip_with(
            starts, ends, lambda start, end: F.slice(tokens, start + 1, end - start)
        )
        return array_join(flatten(clean_slices), "")

    leading_separators = regexp_extract("text", f"^[{_SEPARATORS}]*", 0)
    tokens = regexp_extract_all("text", lit(f"{_WORD}[{_SEPARATORS}]*"), 0)
    cleaned_text = concat(leading_separators, let(tokens, concat_clean_tokens))
    text = when(col(overlap_col).isNull(), col("text")).otherwise(cleaned_text)
    return marked_df.withColumn("text", text).drop(overlap_col)


def _with_overlap(
    docs: DataFrame, benchmark: DataFrame, window: int
) -> tuple[DataFrame, str]:
    """Return ``docs`` with an overlap struct (null for clean documents), and that column's name."""
    if window < 1:
        raise ValueError("window must be at least 1")
    ngrams = materialize(_build_benchmark_ngrams(benchmark, window), "benchmark-grams")
    overlaps = materialize(
        _aggregate_overlaps(_find_ngram_matches(docs, ngrams)), "overlaps"
    )
    overlap_col = unique_column_name(docs, "overlap")
    return join_lookup(docs, _digest(), overlaps, overlap_col), overlap_col


def _tokenize() -> Column:
    return regexp_extract_all(ascii_lower(col("text")), lit(_WORD), 0)


def _digest() -> Column:
    return unhex(sha2("text", 256))


def _explode_ngrams(df: DataFrame) -> DataFrame:
    """Explode ``words`` into n-grams of size ``length``, each with its ``first`` index and hash."""
    last_start = size("words") - col("length")
    starts = when(last_start >= 0, sequence(lit(0), last_start))
    return _with_ngram(df.withColumn("first", explode(starts)))


def _with_ngram(df: DataFrame) -> DataFrame:
    ngram = F.slice("words", col("first") + 1, col("length"))
    return df.withColumn("gram", ngram).withColumn("hash", xxhash64("gram"))


def _build_benchmark_ngrams(benchmark: DataFrame, window: int) -> DataFrame:
    items = benchmark.select(col("item_id").cast("string"), _tokenize().alias("words"))
    items = items.filter(size("words") > 0)
    ngrams = _explode_ngrams(
        items.withColumn("length", least(size("words"), lit(window)))
    )
    return ngrams.groupBy("hash", col("gram").alias("wanted")).agg(
        collect_set("item_id").alias("item_ids")
    )


def _find_ngram_matches(docs: DataFrame, ngrams: DataFrame) -> DataFrame:
    """Return the verified matches of ``ngrams``, each with the digest of its document's text."""
    tokenized_df = with_columns_once(
        docs.select("text"), digest=_digest(), words=_tokenize()
    )
    windows = _get_candidate_windows(tokenized_df.drop("text"), ngrams).drop("words")
    if fits_broadcast(ngrams, ngrams.count()):
        hash_matches = windows.join(broadcast(ngrams), "hash")
    else:
        hash_matches = lookup_join(
            prefilter_by_keys(windows, ngrams, ["hash"]), ngrams, ["hash"]
        )
    # With a plain equality filter, the optimizer would add the words to the join key.
    return hash_matches.filter(array_contains(array("wanted"), col("gram")))


def _get_candidate_windows(tokenized_df: DataFrame, ngrams: DataFrame) -> DataFrame:
    """Return the windows of ``words`` to look up in ``ngrams``.

    Short items come in many lengths, and each length would cost one lookup per word. They are
    therefore indexed by prefix, and a length is only tried at positions where its prefix matches.
    """
    ngram_size = size("wanted")
    lengths = sorted(
        length for (length,) in ngrams.select(ngram_size).distinct().collect()
    )
    if len(lengths) > 2:
        min_length, max_length = lengths[0], lengths[-1]
        prefix_hash = xxhash64(F.slice("wanted", 1, min_length)).alias("hash")
        prefixes = ngrams.filter(ngram_size < max_length).groupBy(prefix_hash)
        prefixes = prefixes.agg(collect_set(ngram_size).alias("lengths"))
        if fits_broadcast(prefixes, prefixes.count()):
            prefix_windows = _explode_ngrams(
                tokenized_df.withColumn("length", lit(min_length))
            )
            joined_df = prefix_windows.join(broadcast(prefixes), "hash", "left")
            candidate_lengths = coalesce(
                array_append("lengths", max_length), lit([max_length])
            )
            candidates = joined_df.withColumn(
                "length", explode(candidate_lengths)
            ).drop("lengths")
            return _with_ngram(
                candidates.filter(col("first") + col("length") <= size("words"))
            )
    return _explode_ngrams(
        tokenized_df.withColumn("length", explode(lit(lengths).cast("array<int>")))
    )


def _aggregate_overlaps(matches: DataFrame) -> DataFrame:
    """Aggregate matches by text digest, using sets so duplicate texts are not double-counted."""
    grouped_df = matches.groupBy("digest").agg(
        collect_set(struct("first", "length")).alias("hits"),
        collect_set("item_ids").alias("item_ids"),
    )

    def sorted_union(arrays: Column) -> Column:
        return sort_array(array_distinct(flatten(arrays)))

    def find_span_bounds(step: int) -> Column:
        return F.filter(
            "hit", lambda pos, i: ~get("hit", i + step).eqNullSafe(pos + step)
        )

    match_ranges = transform(
        "hits", lambda h: sequence(h["first"], h["first"] + h["length"] - 1)
    )
    return with_columns_once(grouped_df, hit=sorted_union(match_ranges)).select(
        "digest",
        size("hit").alias("n_hit"),
        arrays_zip(
            find_span_bounds(-1).alias("first"), find_span_bounds(1).alias("last")
        ).alias("spans"),
        sorted_union(col("item_ids")).alias("item_ids"),
    )
