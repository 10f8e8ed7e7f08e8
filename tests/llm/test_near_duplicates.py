from __future__ import annotations

import numpy as np
import xxhash

from kosar.llm import anchor_duplicates as ad
from kosar.llm.components import components
from tests.llm.conftest import ODD_TEXTS


def slow_fingerprint(text: str) -> int:
    table = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    words = [w for w in "".join(" " if c in " \t\n\v\f\r" else c for c in text.translate(table)).split(" ") if w]
    shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def brute_force(bits: dict[int, int]) -> dict[int, int]:
    label = {i: i for i in bits}
    changed = True
    while changed:
        changed = False
        for i in bits:
            low = min(label[j] for j in bits if (bits[i] ^ bits[j]).bit_count() <= 4)
            changed |= low < label[i]
            label[i] = min(label[i], low)
    return label


def test_components_match_brute_force(spark, documents_of, prose):
    texts = [t for t in ODD_TEXTS]
    for seed in range(12):
        base = prose(300, seed)
        texts += [base, base, base + " end", base.replace(" ", "  ", 5).upper() if seed % 2 else base[:-4]]
    got = {r.doc_id: r for r in ad.near_duplicates(documents_of(texts)).collect()}
    bits = {i: slow_fingerprint(t or "") for i, t in enumerate(texts)}
    assert {i: int(r.fingerprint, 16) for i, r in got.items()} == bits
    assert {i: r.component_id for i, r in got.items()} == brute_force(bits)


def test_links_within_the_distance_are_all_found(spark):
    rng = np.random.default_rng(5)
    centres = rng.integers(0, 2**64, 40, np.uint64)
    values = {int(c) for c in centres}
    for c in centres.tolist():  # rings of fingerprints one to six bits away, and chains
        for n in range(1, 7):
            for _ in range(4):
                c2 = c
                for bit in rng.choice(64, n, replace=False):
                    c2 ^= 1 << int(bit)
                values.add(c2)
    signed = [v - 2**64 if v >= 2**63 else v for v in values]
    table = spark.createDataFrame([(v,) for v in signed], "bits long")
    expected = brute_force({s: s % 2**64 for s in signed})
    for count, home_rows in ((len(signed), 1 << 16), (10**9, 1 << 16), (100, 3)):  # few, wide and split anchors
        links = ad.linked_fingerprints(table, 4, count, home_rows)
        found = {r.node: r.component for r in components(links).collect()}
        assert {s: found.get(s, s) for s in signed} == expected


def test_some_block_has_one_differing_bit_at_most():
    rng = np.random.default_rng(2)
    for max_bits in (1, 3, 4, 6):
        masks = np.array([sum(1 << int(b) for b in rng.choice(64, max_bits, replace=False)) for _ in range(2000)], np.uint64)
        for blocks in ad.block_layouts(max_bits):
            assert max(b.width for b in blocks) <= 40
            assert (np.min([np.bitwise_count(b.values(masks)) for b in blocks], axis=0) <= 1).all()


def test_work_of_a_fingerprint_hardly_grows_with_their_number():
    def work(n):
        return sum(b.cost(n) for b in ad.covered_blocks(4, n))

    assert work(10**9) < 8 * work(10**6)


def test_every_value_meets_its_neighbours_at_home():
    for width in (3, 16, 21, 22, 32):
        block = ad.CoveredBlock((0, width))
        values = np.random.default_rng(1).integers(0, 2**width, 50).astype(np.uint64)
        reached = [set() for _ in values]
        for index, anchors in block.within_reach(values):
            for i, a in zip(index.tolist(), anchors.tolist()):
                assert a not in reached[i]
                reached[i].add(a)
        for i, value in enumerate(values):
            near = np.array([value, *(value ^ np.uint64(1 << b) for b in range(width))], np.uint64)
            assert set(block.home(near).tolist()) == reached[i]


def test_chains_and_rings_become_one_component(spark):
    pairs = [(i + 1, i) for i in range(1, 60)] + [(60, 1)] + [(101, 100), (102, 100)]
    got = {r.node: r.component for r in components(spark.createDataFrame(pairs, "high long, low long")).collect()}
    assert got == {**{i: 1 for i in range(1, 61)}, 100: 100, 101: 100, 102: 100}


def test_empty_table_and_missing_ids(documents_of, prose):
    assert ad.near_duplicates(documents_of([])).count() == 0
    same = prose(50, 1)
    rows = ad.near_duplicates(documents_of([same, same, prose(50, 2)], [3, None, None])).collect()
    assert sorted((r.doc_id or -1, r.component_id or -1) for r in rows) == [(-1, -1), (-1, 3), (3, 3)]
