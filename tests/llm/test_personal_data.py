"""Personal data in whole documents against plain regular expressions, and in texts of very many numbers."""

from __future__ import annotations

import random
import re
import time
from hashlib import sha256

from ecopulse.llm import personal_data

PATTERNS = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}
# Made up for the test; the card number is a published example.
PIECES = ["4111 1111 1111 1111", "4111-1111-1111-1112", "10.0.0.255", "1.2.3.256", "1.2.3.4.5.6.7.8", "a.b@c.example", "x@y", "@", "+1 (234) 555-7713", "+12 3",
          "card", "server", "\U0001f600", "é", "\n", " ", ".", "-", "7", "42 ", " ", " ", "call 555-123-4567", "DE89370400440532013000"]


def luhn(digits: str) -> bool:
    doubled = [int(d) * (2 if i % 2 else 1) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


def plain_spans(text: str) -> list[tuple[str, int, int]]:
    def valid(kind, match):
        digits = re.sub("[^0-9]", "", match)
        return {"email": True, "ip": kind == "ip" and all(int(part) <= 255 for part in match.split(".")),
                "card": 13 <= len(digits) <= 19 and luhn(digits), "phone": 9 <= len(digits) <= 15}[kind]

    return [(kind, m.start(), m.end()) for kind, pattern in PATTERNS.items() for m in re.finditer(pattern, text) if valid(kind, m.group())]


def test_documents_equal_plain_search(spark, tmp_path):
    rng = random.Random(4)
    texts = [None, "", *("".join(rng.choices(PIECES, k=rng.choice((3, 20, 60)))) for _ in range(300)), " ".join(rng.choices(PIECES, k=6000))]
    spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").write.parquet(f"{tmp_path}/documents.parquet")
    rows = {r.doc_id: r for r in personal_data.scan_documents(spark, str(tmp_path)).collect()}
    assert len(rows) == len(texts)
    for doc_id, text in enumerate(texts):
        expected, row = plain_spans(text or ""), rows[doc_id]
        listed = [":".join(map(str, span)) for span in expected]
        assert row.base_sha256 == sha256(",".join(listed).encode()).hexdigest()
        assert [row[f"n_{kind}"] for kind in PATTERNS] == [sum(span[0] == kind for span in expected) for kind in PATTERNS]
        assert set(listed) <= set(row.spans.split(","))


def test_words_around_a_match_are_found_in_every_block(spark):
    # Local numbers count only with such a word nearby; more of them than one block holds.
    text = "call 555-123-4567 " * 700 + "x" * 100 + " 555-123-4567"
    row = personal_data.find_personal_data(spark.createDataFrame([(1, text)], "doc_id bigint, text string")).first()
    assert [text[s.start:s.end] for s in row.local_phone] == ["555-123-4567"] * 700


def test_time_grows_with_the_length_of_a_text(spark):
    def seconds(text):
        docs = spark.createDataFrame([(1, text)], "doc_id bigint, text string")
        begin = time.monotonic()
        personal_data.find_personal_data(docs).collect()
        return time.monotonic() - begin

    seconds("12, 5@x.example ")
    for many in ("12, " * 40_000, "a@x.example " * 40_000):
        assert seconds(many) < 15
