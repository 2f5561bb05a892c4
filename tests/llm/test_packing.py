"""Packed sequences hold every id of every document exactly once; all texts are made up for the tests."""

from __future__ import annotations

import os
import random
from collections import Counter, defaultdict

import pytest

from cinesync.llm.packing import Packer, Piece, pack_documents


@pytest.mark.parametrize("capacity", [64, 100, 1024])
@pytest.mark.parametrize("longest", [1, 40, 3000])
def test_sequences_are_full_and_keep_all_ids_in_order(capacity, longest):
    chance = random.Random(capacity + longest)
    lengths = [chance.randint(1, longest) for _ in range(500)]
    packer, sequences = Packer(capacity, last_class=8), []
    for document, length in enumerate(lengths):
        ids = b"".join(n.to_bytes(4, "little") for n in range(length))
        sequences += packer.add(Piece(document, 0, length, ids))
    full = len(sequences)
    sequences += packer.finish()
    sizes = [sum(map(len, s)) for s in sequences]
    assert set(sizes[:full]) <= {capacity} and all(n == capacity or n.bit_count() == 1 for n in sizes)
    found = defaultdict(list)
    for piece in (p for s in sequences for p in s):
        found[piece.document].append((piece.start, piece.ids))
    for document, length in enumerate(lengths):
        pieces = sorted(found[document])
        assert b"".join(ids for _, ids in pieces) == b"".join(n.to_bytes(4, "little") for n in range(length))
        assert [start for start, _ in pieces] == [sum(len(i) // 4 for _, i in pieces[:n]) for n in range(len(pieces))]


def test_a_class_takes_a_fixed_number_of_documents_and_the_head_of_one_more():
    packer = Packer(100, last_class=8)
    sequences = [s for document in range(8) for s in packer.add(Piece(document, 0, 30, bytes(4 * 30)))]
    assert [[(p.document, p.start, len(p)) for p in s] for s in sequences] == [
        [(0, 0, 30), (1, 0, 30), (2, 0, 30), (3, 0, 10)], [(4, 0, 30), (5, 0, 30), (6, 0, 30), (7, 0, 10)]]


def test_packed_documents_equal_the_tokenizer(documents, no_documents, texts):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    plain = Tokenizer.from_file(path)
    rows = pack_documents(documents, path, capacity=256).collect()
    assert len({r.sequence_id for r in rows}) == len(rows)
    pieces = defaultdict(list)
    for row in rows:
        assert len(row.ids) == 4 * sum(p.length for p in row.pieces)
        at = 0
        for p in row.pieces:
            pieces[p.document, p.tokens, p.start].append(bytes(row.ids[at : at + 4 * p.length]))
            at += 4 * p.length
    want = Counter()
    for document, text in texts:
        ids = [*plain.encode(text or "", add_special_tokens=False).ids, 0]
        want[document] += len(ids)
        at = 0
        while at < len(ids):  # follow the pieces of the document, taking a matching one at each step
            choices = pieces[document, len(ids), at]
            taken = next(c for c in choices if c == b"".join(i.to_bytes(4, "little") for i in ids[at : at + len(c) // 4]))
            choices.remove(taken)
            at += len(taken) // 4
    assert not any(pieces.values())
    assert pack_documents(no_documents, path).count() == 0
