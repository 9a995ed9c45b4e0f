"""Notices of any length against a search of every block in plain Python; the texts are made up for the tests."""

from __future__ import annotations

import random
import re

from ecopulse.llm import license_scan
from ecopulse.llm.license_scan import NOTICES, WORD, block_words, needed, notice_words


def searched(text: str, notices, containment: float) -> dict[str, float]:
    found, words = {}, re.findall(WORD, text.lower())
    for label, notice in notices:
        own, length = set(notice_words(notice)), block_words(notice)
        best = max(len(own & set(words[i: i + length])) for i in range(0, len(words) + 1, length // 2))
        if best >= needed(len(own), containment):
            found[label] = round(best / len(own), 9)
    return found


def test_equals_a_search_of_every_block(spark):
    rng = random.Random(3)
    common, rare = [f"w{i}" for i in range(60)], [f"r{i}" for i in range(400)]
    notices = [(f"n{size}", " ".join(rng.choice(common if rng.random() < 0.5 else rare) for _ in range(size))) for size in (1, 5, 40, 64, 65, 130, 300)]
    texts = ["", " ... "]
    for _ in range(12):
        for _, notice in notices:
            copy = [rng.choice(common) if rng.random() < rng.choice([0, 0.1, 0.2]) else w for w in notice.split()]
            lead = [rng.choice(common) for _ in range(rng.randrange(400))]
            texts.append(" ".join([*lead, *copy, *lead[:50]]))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    frequencies = license_scan.word_frequencies(docs, sorted({w for _, n in notices for w in notice_words(n)}))
    got = docs.select("doc_id", license_scan.notice_matches(docs["text"], frequencies, notices, 0.8).alias("found")).collect()
    want = {i: searched(text, notices, 0.8) for i, text in enumerate(texts)}
    assert {r.doc_id: {x.label: round(x.score, 9) for x in r.found} for r in got} == want
    assert {label for found in want.values() for label in found} == {label for label, _ in notices}


def test_whole_licence_texts(spark):
    whole = dict(NOTICES)
    texts = [f"{'word ' * 333}{whole[name]}{' end' * 50}" for name in ("bsd-3-clause", "isc", "mit")]
    found = license_scan.scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")).orderBy("doc_id").collect()
    assert [{"bsd-3-clause", "isc", "mit"} & {n.label for n in r.notices} for r in found] == [{"bsd-3-clause"}, {"isc"}, {"mit"}]
