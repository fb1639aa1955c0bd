"""Find and remove benchmark passages in training documents using a suffix automaton.

Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. A *window*
is 13 consecutive words of a benchmark item, or the whole item if it is shorter. A document word is
a *hit* if it falls inside an occurrence of a window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratewright.llm.columns import (
    apply_text_udf,
    nest_original_row,
    sanitize_utf8,
    with_struct_fields,
)
from ratewright.llm.kernels.automaton import SuffixAutomaton
from ratewright.operators.skew import skew_aware_join
from ratewright.runtime.arguments import require_positive
from ratewright.runtime.frames import union_all
from ratewright.runtime.limits import count_chunks
from ratewright.runtime.workspace import checkpoint

_SPANS_TYPE = "array<struct<first_word: int, end_word: int, start: int, end: int>>"
_MATCHES_SCHEMA = (
    f"n_words bigint, longest_match bigint, spans {_SPANS_TYPE}, item_ids array<string>"
)

# Sort the spans and merge any that are adjacent or overlapping.
_MERGE_SPANS_SQL = f"""
    aggregate(array_sort(concat(spans, coalesce(more_spans, array()))), cast(array() AS {_SPANS_TYPE}),
        (merged, span) -> if(
            span.first_word <= try_element_at(merged, -1).end_word,
            array_append(slice(merged, 1, size(merged) - 1), named_struct(
                'first_word', element_at(merged, -1).first_word,
                'end_word', greatest(element_at(merged, -1).end_word, span.end_word),
                'start', element_at(merged, -1).start,
                'end', greatest(element_at(merged, -1).end, span.end))),
            array_append(merged, span)))
"""


def find_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    max_percent: int = 5,
    shard_bytes: int = 2 << 20,
) -> DataFrame:
    """Match documents (``doc_id``, ``text``) against benchmark items (``item_id``, ``text``).

    Null text is treated as empty. Duplicate documents are each reported, while duplicate items
    count once. Items with a null id still produce hits but are omitted from ``item_ids``.

    Args:
        max_percent: Percentage of hit words that marks a document with any hit as contaminated.
        shard_bytes: Target bytes of item text per automaton. Larger benchmarks are sharded and
            need one document scan per shard; the result is the same.

    Returns:
        ``doc_id``, ``n_words``, ``n_hit``, ``contaminated``, the matched ``item_ids`` sorted as
        strings, the ``longest_match`` with a single item in words (0 if there are no hits), and
        the ``spans`` of hit words as half-open word and character ranges.
    """
    overlaps = _scan_for_overlaps(
        docs.select("doc_id", "text"), benchmark, window, max_percent, shard_bytes
    )
    columns = ("n_words", "n_hit", "contaminated", "item_ids", "longest_match", "spans")
    return overlaps.select("row.doc_id", *columns)


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    max_percent: int = 5,
    shard_bytes: int = 2 << 20,
) -> DataFrame:
    """Drop contaminated documents and remove spans of ``window`` or more hit words from the rest.

    All other text and columns are unchanged. See ``find_overlaps`` for the arguments.
    """
    overlaps = _scan_for_overlaps(
        docs, benchmark, window, max_percent, shard_bytes
    ).filter("NOT contaminated")
    long_spans_sql = (
        f"filter(spans, span -> span.end_word - span.first_word >= {window})"
    )
    overlaps = overlaps.withColumn("cuts", F.expr(long_spans_sql))
    remaining_text_sql = """
        array_join(zip_with(array_prepend(cuts.end, 0), array_append(cuts.start, length(text)),
            (first, last) -> substr(text, first + 1, last - first)), '')
    """
    cleaned_text = F.expr(f"if(size(cuts) = 0, row.text, {remaining_text_sql})")
    return overlaps.select(
        F.inline(F.array(F.col("row").withField("text", cleaned_text)))
    )


def _scan_for_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int,
    max_percent: int,
    shard_bytes: int,
) -> DataFrame:
    require_positive(window=window, shard_bytes=shard_bytes)
    items = benchmark.select(
        F.col("item_id").cast("string"), sanitize_utf8()
    ).distinct()
    n_shards = count_chunks(
        items.agg(F.sum(F.octet_length("text"))).first()[0] or 0, shard_bytes
    )

    def match_shard(shard: int) -> Column:
        shard_items = items.filter(
            f"pmod(xxhash64(item_id, text), {n_shards}) = {shard}"
        ).toArrow()
        ids = shard_items["item_id"].to_pylist()
        texts = shard_items["text"].combine_chunks()
        return apply_text_udf(SuffixAutomaton(ids, texts, window).scan, _MATCHES_SCHEMA)

    nested_docs = nest_original_row(docs).withColumn("text", sanitize_utf8())
    matches = with_struct_fields(nested_docs, match_shard(0))
    if n_shards > 1:
        hashed_docs = nested_docs.selectExpr("sha2(text, 256) AS digest", "text")
        scans = (
            with_struct_fields(hashed_docs, match_shard(shard))
            for shard in range(1, n_shards)
        )
        other_matches = [
            checkpoint(scan.filter("longest_match > 0").drop("text")) for scan in scans
        ]
        matches = _merge_matches(matches, union_all(other_matches))
    n_hit = F.expr(
        "aggregate(spans, 0L, (n, span) -> n + span.end_word - span.first_word)"
    )
    contaminated = F.expr(f"n_hit > 0 AND 100 * n_hit >= {max_percent} * n_words")
    return matches.withColumn("n_hit", n_hit).withColumn("contaminated", contaminated)


def _merge_matches(matches: DataFrame, other_matches: DataFrame) -> DataFrame:
    """Merge in the matches from the other shards, joining on the text digest."""
    by_digest = other_matches.distinct().groupBy("digest")
    aggregated = by_digest.agg(
        F.max("longest_match").alias("more_match"),
        F.flatten(F.collect_list("spans")).alias("more_spans"),
        F.flatten(F.collect_list("item_ids")).alias("more_ids"),
    )
    joined = skew_aware_join(
        matches.withColumn("digest", F.sha2("text", 256)),
        aggregated,
        ["digest"],
        "left",
    )
    return joined.selectExpr(
        "text",
        "row",
        "n_words",
        "greatest(longest_match, more_match) AS longest_match",
        f"{_MERGE_SPANS_SQL} AS spans",
        "array_sort(array_union(item_ids, coalesce(more_ids, array()))) AS item_ids",
    )
