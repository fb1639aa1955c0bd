"""Tests for benchmark decontamination, comparing the suffix automaton with brute-force search."""

import random
import re

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ratewright.llm.decontamination import decontaminate, find_overlaps
from ratewright.llm.kernels.automaton import SuffixAutomaton
from tests.helpers import make_df, collect_sorted
from tests.llm.samples import (
    make_documents,
    preserves_conflicting_columns,
    generate_text,
    with_conflicting_columns,
)

ITEMS_SCHEMA = "item_id bigint, text string"
PHRASES = st.lists(st.sampled_from(["a", "A", "b,", "c", "É", "é_"]), max_size=14).map(
    " ".join
)


def words_of(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def brute_force_search(text, items, window):
    """Return matched word positions, item ids and longest match length by trying all offset pairs."""
    words = words_of(text)
    positions = set()
    item_ids = set()
    longest_match = 0
    for item_id, item_words in enumerate(map(words_of, items)):
        for start, offset in (
            (s, o) for s in range(len(words)) for o in range(len(item_words))
        ):
            word_matches = [a == b for a, b in zip(words[start:], item_words[offset:])]
            length = [*word_matches, False].index(False)
            if length >= min(window, len(item_words)):
                positions.update(range(start, start + length))
                item_ids.add(str(item_id))
                longest_match = max(longest_match, length)
    return sorted(positions), sorted(item_ids), longest_match


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(
    st.lists(PHRASES, max_size=5),
    st.lists(st.none() | PHRASES, max_size=5),
    st.integers(1, 5),
)
def test_automaton_matches_brute_force_search(items, texts, window):
    ids = list(map(str, range(len(items))))
    automaton = SuffixAutomaton(ids, pa.array(items, pa.string()), window)
    for text, actual in zip(
        texts, automaton.scan(pa.array(texts, pa.string())).to_pylist()
    ):
        positions, item_ids, longest_match = brute_force_search(text, items, window)
        assert [
            n for s in actual["spans"] for n in range(s["first_word"], s["end_word"])
        ] == positions
        assert (actual["n_words"], actual["item_ids"]) == (
            len(words_of(text)),
            item_ids,
        )
        assert max(actual["longest_match"], window - 1) == max(
            longest_match, window - 1
        )


def test_sharded_overlaps_match_unsharded(spark):
    rng = random.Random(0)
    words = generate_text(rng, 200).split()
    items = [(n, " ".join(words[7 * n :][: rng.randint(3, 25)])) for n in range(20)]
    texts = [" ".join(words[start : start + 60]) for start in range(0, 200, 20)]
    docs = make_documents(spark, [*texts, texts[0], None])
    benchmark = make_df(spark, items, ITEMS_SCHEMA)
    unsharded = collect_sorted(find_overlaps(docs, benchmark))
    assert collect_sorted(find_overlaps(docs, benchmark, shard_bytes=500)) == unsharded
    assert unsharded[0][2] > 0


@pytest.mark.parametrize("shard_bytes", [1 << 20, 60])
def test_removes_matched_spans_and_drops_contaminated_documents(spark, shard_bytes):
    item_text = (
        "One two three four five six seven eight nine ten eleven twelve thirteen"
    )
    texts = [
        "😀 " * 124 + f"({item_text.upper()}) " + "x " * 124,
        item_text + " x" * 247,
        item_text.rpartition(" ")[0],
        "a short item, " + "x " * 100,
        "Short item!",
        None,
    ]
    docs = with_conflicting_columns(make_documents(spark, texts))
    benchmark = make_df(spark, [(1, item_text), (2, "short item")], ITEMS_SCHEMA)
    cleaned_df = decontaminate(docs, benchmark, shard_bytes=shard_bytes)
    expected_text = "😀 " * 124 + "() " + "x " * 124
    assert collect_sorted(cleaned_df, "doc_id", "text") == [
        (0, expected_text),
        (2, texts[2]),
        (3, texts[3]),
        (5, None),
    ]
    assert cleaned_df.columns == docs.columns and preserves_conflicting_columns(
        cleaned_df
    )
