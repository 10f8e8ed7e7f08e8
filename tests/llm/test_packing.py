from __future__ import annotations

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from kosar.llm import packing
from tests.llm.conftest import ODD_TEXTS


def test_windows_are_balanced_and_hold_every_piece_once():
    rng = random.Random(3)
    for n in (0, 1, 2, 7, 60, 400):
        sizes = [rng.randint(1, 1024) for _ in range(n)]
        windows = packing.windows_within(sizes, 2048)
        assert sorted(i for w in windows for i in w) == list(range(n))
        sums = [sum(sizes[i] for i in w) for w in windows]
        assert all(s <= 2048 for s in sums)
        if n == 400:
            assert sum(sums) > 0.95 * 2048 * len(sums)


def test_two_way_division_of_a_known_set():
    # Differencing gives 16 and 14 here, the known result of the method.
    groups = packing.balanced_windows([8, 7, 6, 5, 4], 2)
    assert sorted(sum([8, 7, 6, 5, 4][i] for i in g) for g in groups) == [14, 16]


def test_pieces_put_together_are_the_documents(documents_of, prose):
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    texts = ODD_TEXTS + [prose(n, n) for n in (1, 50, 900, 5000)] + ["twice", "twice"]
    texts += ["a <|endoftext|>\n<|endoftext|>b <|endoftext|", "\n" * 1_500_000 + "a"]
    rows = packing.packed(documents_of(texts), packing.read_vocabulary(folder)).collect()
    tokens = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    for i, text in enumerate(texts):
        pieces = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.start)
        ids = np.frombuffer(b"".join(r.ids for r in pieces), "<u4").tolist()
        assert ids == [*tokens.encode(text or "", add_special_tokens=False).ids, 1]
        assert [r.start for r in pieces] == np.cumsum([0, *(r.length for r in pieces)])[:-1].tolist()
        assert {r.doc_tokens for r in pieces} == {len(ids)}
    for sequence in {r.sequence_id for r in rows}:
        pieces = sorted((r for r in rows if r.sequence_id == sequence), key=lambda r: r.offset)
        ends = np.cumsum([0, *(r.length for r in pieces)]).tolist()
        assert [r.offset for r in pieces] == ends[:-1] and ends[-1] <= 2048
    assert packing.packed(documents_of([]), packing.read_vocabulary(folder)).count() == 0
