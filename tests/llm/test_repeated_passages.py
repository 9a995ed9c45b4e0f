"""Repeated passages against comparing every pair of strings, on texts made up for the tests."""

from __future__ import annotations

import hashlib
import random

import pytest

from ecopulse.llm.repeated_passages import repeated_passages

SCHEMA = "doc_id bigint, text string, id string, digest string, spans int"


def by_hand(rows, least, keep_first):
    """Remember where each string of ``least`` bytes starts, then mark the bytes to remove."""
    texts = [(NO_ID if i is None else i, (t or "").encode()) for i, t, *_ in rows]
    places: dict[bytes, list] = {}
    for n, (i, text) in enumerate(texts):
        for at in range(len(text) - least + 1):
            places.setdefault(text[at: at + least], []).append((i, n, at))
    out = []
    for n, ((i, text), (doc_id, *_)) in enumerate(zip(texts, rows, strict=True)):
        gone = bytearray(len(text))
        for at in range(len(text) - least + 1):
            others = places[text[at: at + least]]
            if len(others) > 1 if not keep_first else others[0][0] < i or min(p for _, m, p in others if m == n) < at or min(others)[0] < i:
                gone[at: at + least] = b"\1" * least
        spans = [(a, b) for a, b in _runs(gone)]
        out.append((doc_id, len(text), spans, hashlib.sha256(bytes(c for c, g in zip(text, gone, strict=True) if not g)).hexdigest()))
    return sorted(out, key=repr)


def _runs(gone):
    edges = [at for at in range(len(gone) + 1) if (gone[at - 1] if at else 0) != (gone[at] if at < len(gone) else 0)]
    return zip(edges[::2], edges[1::2], strict=True)


NO_ID = 2**63 - 1


def made_up_rows():
    rng = random.Random(5)

    def text(size):
        return "".join(rng.choice("abcdefgé \U0001f600") for _ in range(size))

    passages = [text(size) for size in (12, 20, 25, 45, 90, 160)]
    rows = []
    for i in range(120):
        parts = [rng.choice(passages)[rng.randrange(4):] if rng.random() < 0.5 else text(rng.randrange(30)) for _ in range(rng.randrange(7))]
        rows.append((i % 110, "".join(parts), "x", "y", 1))
    rows += [(200 + i, unit * times, None, None, None) for i, (unit, times) in enumerate([("a", 300), ("ab", 40), ("abcdefgh" * 3, 9), ("", 1), ("\n" * 20, 1)])]
    return [*rows, rows[7], (None, rows[3][1], None, None, None), (None, None, None, None, None), (300, None, "x", "y", 2), (301, passages[5], "x", "y", 2)]


@pytest.mark.parametrize("keep_first", [False, True])
def test_matches_comparing_all_strings(spark, keep_first):
    rows = made_up_rows()
    got = repeated_passages(spark.createDataFrame(rows, SCHEMA), 20, keep_first).collect()
    assert sorted(((r.doc_id, r.n_bytes, [tuple(s) for s in r.spans], r.kept_sha256) for r in got), key=repr) == by_hand(rows, 20, keep_first)


def test_empty_table(spark):
    assert repeated_passages(spark.createDataFrame([], SCHEMA)).count() == 0
