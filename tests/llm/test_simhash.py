"""SimHash groups against all pairs, and the trie join alone."""

from __future__ import annotations

import numpy as np
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st

from panelmart.llm.simhash import block_keys, drop_near_duplicates, near_duplicates, simhash, trie_components
from tests.llm.corpora import documents, odd_texts, words


def reachable(prints: list[int], max_bits: int) -> list[int]:
    """Smallest position that each can reach over links, by comparing all pairs."""
    label = list(range(len(prints)))
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(prints):
            for j, b in enumerate(prints):
                if (a ^ b).bit_count() <= max_bits and label[j] < label[i]:
                    label[i], changed = label[j], True
    return label


@settings(max_examples=60, deadline=None)
@given(st.lists(st.integers(0, 3), min_size=1, max_size=4), st.lists(st.integers(0, 63), max_size=24), st.integers(0, 4))
def test_trie_join_equals_all_pairs(bases, flips, max_bits):
    found = {b * 0x0123456789ABCDEF % 2**64 for b in bases}
    for bit in flips:
        found |= {value ^ 1 << bit for value in sorted(found)[:3]}
    prints = np.array(sorted(found), np.uint64)
    label = trie_components(np.zeros(len(prints), int), prints, max_bits)
    assert list(label) == reachable([int(p) for p in prints], max_bits)


@given(st.integers(0, 2**64 - 1), st.sets(st.integers(0, 63), max_size=3))
def test_close_fingerprints_share_a_key(value, flips):
    other = value
    for bit in flips:
        other ^= 1 << bit
    keys = block_keys(np.array([value, other], np.uint64), 3)
    assert (keys[0] == keys[1]).any()


def test_fingerprint_counts_repeated_shingles():
    parts = [b"a b c", b"b c a", b"c a b", b"a b c"]
    hashes = [xxhash.xxh64_intdigest(p, 42) for p in parts]
    expected = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > 4)
    assert simhash(b"A b c\ta B c") == expected
    assert simhash(b"A b") == xxhash.xxh64_intdigest(b"a b", 42)
    assert simhash(b" \n") == 0


def test_groups_equal_all_pairs(spark):
    texts = dict(odd_texts())
    for i in range(30):
        text = words(i % 10, 120)
        text[i] = "changed"
        texts[i] = " ".join(text)
    texts.pop(None)
    found = {r["doc_id"]: r for r in near_duplicates(documents(spark, texts)).collect()}
    ids = sorted(texts)
    prints = [simhash((texts[i] or "").encode()) for i in ids]
    assert [int(found[i]["fingerprint"], 16) for i in ids] == prints
    assert [found[i]["component_id"] for i in ids] == [ids[k] for k in reachable(prints, 3)]


def test_one_document_of_each_group_stays(spark):
    text = " ".join(words(1, 50))
    df = documents(spark, [(5, text), (3, text), (9, text), (4, "something else entirely"), (None, text), (3, text)])
    kept = drop_near_duplicates(df)
    assert kept.columns == df.columns
    assert sorted((r["doc_id"] or 0) for r in kept.collect()) == [0, 3, 3, 4]
    assert drop_near_duplicates(df.filter("false")).count() == 0
