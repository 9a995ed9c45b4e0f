"""Phrase mining against counting all phrases one by one, on texts made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter

from ecopulse.llm.collocations import collocations

SCHEMA = "doc_id bigint, text string, lang string, item bigint, a string"


def by_hand(rows, least, top, longest=3):
    """Count every phrase of every language and apply the definition."""
    fold = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    counts, total = Counter(), Counter()
    for _, text, lang, *_ in rows:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(fold)):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            for size in range(1, longest + 1):
                counts.update((lang, tuple(words[i: i + size])) for i in range(len(words) - size + 1))
    found = {}
    for (lang, phrase), a in counts.items():
        if a >= least and len(phrase) > 1:
            cuts = [(10**6 * a * a // (counts[lang, phrase[:k]] * counts[lang, phrase[k:]]), k) for k in range(1, len(phrase))]
            score, k = min(cuts)
            found[lang, phrase] = (a, counts[lang, phrase[:k]], counts[lang, phrase[k:]], total[lang], score)
    absorbed = {(lang, phrase[i: j]) for (lang, phrase), (a, *_) in found.items() for i in range(len(phrase)) for j in range(i + 1, len(phrase) + 1)
                if j - i < len(phrase) and 100 * a >= 50 * counts[lang, phrase[i: j]]}
    out = []
    for lang in total:
        best = sorted(((-s[4], -s[0], " ".join(p).encode(), s) for (of, p), s in found.items() if of == lang and (of, p) not in absorbed))[:top]
        out += [(lang, i + 1, phrase.decode(), *s) for i, (_, _, phrase, s) in enumerate(best)]
    return sorted(out)


def made_up_rows():
    rng = random.Random(3)
    words = ["Ab", "ab", "été", "x", "the", "\U0001f600", "of", "zz z", "a.b", "q", "r", "s"]
    rows = []
    for i in range(300):
        text = "".join(rng.choice(words) + rng.choice([" ", " ", " ", "\t ", ", ", "\n", " new york city "]) for _ in range(rng.randrange(40)))
        rows.append((i % 250, text, rng.choice(["en", "fr", None, "und"]), 1, "x"))
    return [*rows, rows[0], (None, None, "en", None, None), (1, "", None, 1, "y"), (2, " .,;", "de", 1, "y"), (3, "long walk " * 30_000, "en", 1, "z")]


def test_matches_counting_all_phrases(spark):
    rows = made_up_rows()
    for longest, least, top in ((3, 10, 2000), (3, 3, 7), (2, 10, 2000), (4, 10, 2000)):
        got = collocations(spark.createDataFrame(rows, SCHEMA), longest, least, top).collect()
        assert sorted(map(tuple, got)) == by_hand(rows, least, top, longest)


def test_empty_table_has_no_phrases(spark):
    got = collocations(spark.createDataFrame([], SCHEMA))
    assert got.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert got.count() == 0
