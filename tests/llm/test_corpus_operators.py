"""Corpus operators against brute force, exact expectations and held-out rows, on texts made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from ecopulse.llm import (decontamination, exact_dedup, html_text, language, license_scan, mixing, personal_data, quality, sharding,
                          similar_texts)

SCHEMA = "doc_id bigint, text string, lang string, source string, size int, component string"
WORDS = [a + b + c for a in ("ba", "ke", "li", "mo", "nu") for b in ("ra", "se", "ti", "vo") for c in ("n", "st", "m", "l", "ck")]


def prose(rng: random.Random, size: int) -> list[str]:
    return [rng.choice(WORDS) for _ in range(size)]


def rows_of(texts, source="a"):
    """Rows with further columns whose names the operators use themselves."""
    return [(i, t, "en", source, -1, "x") for i, t in enumerate(texts)]


ODD = [None, "", " \t\n", "one", "one", "ONE", "a b", "été \U0001f600 déjà", "word " * 30_000]


@pytest.fixture(scope="module")
def odd_docs(spark):
    rows = [*rows_of(ODD), (None, "no id", None, None, None, None), (3, "one", None, None, 1, "y")]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def empty_docs(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.mark.parametrize("id_bits", [64, 4])
def test_equal_texts_match_grouping_by_text(spark, odd_docs, id_bits):
    """With 4-bit chunk hashes nearly all clash, and the groups are the same."""
    got = Counter(tuple(r) for r in exact_dedup.equal_texts(odd_docs, id_bits).select("doc_id", "keep_id", "group_size", "text_sha256").collect())
    groups: dict[str, list] = {}
    for r in odd_docs.collect():
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]+", " ", r.text or ""), []).append(r.doc_id)
    assert got == Counter((i, min((x for x in ids if x is not None), default=None), len(ids), hashlib.sha256(t.encode()).hexdigest())
                          for t, ids in groups.items() for i in ids)
    assert exact_dedup.equal_texts(odd_docs, id_bits).where("kept").count() == len(groups)


def test_similar_texts_match_all_pairs(spark):
    rng = random.Random(1)
    texts = [" ".join(prose(rng, rng.choice((2, 20, 60)))) for _ in range(40)]
    for base in (prose(rng, 150), prose(rng, 40)):
        for _ in range(40):
            copy = list(base)
            for _ in range(rng.randrange(6)):
                copy[rng.randrange(len(copy))] = rng.choice(WORDS)
            texts.append(" ".join(copy))
    texts += [None, "", texts[0]]
    sets = [frozenset(zip(*[(t or "").split()[i:] for i in range(3)], strict=False)) or frozenset([tuple((t or "").split())] if t else []) for t in texts]
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= 90 * len(a | sets[j]):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_texts.similar_texts(spark.createDataFrame(rows_of(texts), SCHEMA)).collect()}
    assert got == {i: (len(s), group[i]) for i, s in enumerate(sets)}


def test_one_of_each_group_stays(odd_docs):
    kept = similar_texts.one_of_each(odd_docs)
    assert kept.columns == odd_docs.columns
    assert Counter((r.text or "").lower() for r in kept.collect())["one"] == 1


def test_edited_benchmark_items_are_found(spark):
    rng = random.Random(2)
    item, clean = prose(rng, 40), [prose(rng, 200) for _ in range(30)]
    edited = [w if i % 6 else "changed" for i, w in enumerate(item)]
    texts = [" ".join(c) for c in clean] + [" ".join(clean[0][:50] + part + clean[1][:50]) for part in (item, edited)] + [None, ""]
    items = spark.createDataFrame([(7, " ".join(item).upper()), (8, None), (9, "too short")], "item_id bigint, text string")
    docs = spark.createDataFrame(rows_of(texts), SCHEMA)
    found = {r.doc_id: r for r in decontamination.contaminated(docs, items).collect()}
    assert set(found) == {30, 31}
    assert (found[30].item_id, found[30].score, found[30].first_word, found[30].end_word) == (7, 1.0, 50, 90)
    assert decontamination.without_benchmark(docs, items).count() == len(texts) - 2


def test_every_copy_that_scores_enough_is_found(spark):
    rng = random.Random(6)
    item, long_item, filler = prose(rng, 40), prose(rng, 200), prose(rng, 400)
    # Made-up edits: every fifth or third word changed, a word added after each, and a passage of a long item.
    copies = [[w if i % 5 else "changed" for i, w in enumerate(item)], [w if i % 3 != 2 else "changed" for i, w in enumerate(item)],
              [x for w in item for x in (w, "added")], long_item[60:140]]
    texts = [" ".join(filler[:200] + copy + filler[200:]) for copy in copies] + [" ".join(filler)]
    items = spark.createDataFrame([(1, " ".join(item)), (2, " ".join(long_item))], "item_id bigint, text string")
    docs = spark.createDataFrame(rows_of(texts), SCHEMA)
    assert sorted((r.doc_id, r.item_id) for r in decontamination.contaminated(docs, items).collect()) == [(0, 1), (1, 1), (2, 1), (3, 2)]
    assert [r.doc_id for r in decontamination.without_benchmark(docs, items).collect()] == [4]


def test_short_unspaced_and_unnamed_items_are_found(spark):
    rng = random.Random(9)
    unnamed = " ".join(prose(rng, 20))
    # Made-up items: three words, one word, a Chinese sentence, and one without an id.
    items = [(1, "Name three rivers"), (2, "Zugzwang?"), (3, "哪一条河流是世界上最长的河流"), (None, unnamed)]
    texts = ["please name three rivers now", "in zugzwang", "请问哪一条河流是世界上最长的河流呢", f"so {unnamed} it is",
             "name three long rivers", "three rivers", "一条河流"]
    docs, items = spark.createDataFrame(rows_of(texts), SCHEMA), spark.createDataFrame(items, "item_id bigint, text string")
    assert {r.doc_id: r.item_id for r in decontamination.contaminated(docs, items).collect()} == {0: 1, 1: 2, 2: 3, 3: None}
    assert [r.doc_id for r in decontamination.without_benchmark(docs, items).orderBy("doc_id").collect()] == [4, 5, 6]


def test_alignment_bound_misses_nothing():
    """Against aligning every item with the whole text, on made-up texts of few different words."""
    rng = random.Random(7)
    items = [(i, " ".join(rng.choices(WORDS[:30], k=rng.choice((8, 12, 30, 120))))) for i in range(12)]
    block = decontamination.Benchmark.of(items)
    found = 0
    for _ in range(150):
        copy = [w for w in rng.choice(items)[1].split() for w in rng.choice(([w], [w], [w], [], [w, "added"], ["changed"]))]
        text = " ".join(rng.choices(WORDS[:30], k=40) + copy + rng.choices(WORDS[:30], k=40))
        (_, words), = decontamination._texts(pa.array([text]))
        scores = [decontamination.align(own, words)[0] for own in block.words]
        expected = {i: s / len(own) for i, (s, own) in enumerate(zip(scores, block.words, strict=True)) if s >= decontamination.needed_score(len(own))}
        assert {i: score for i, score, _, _ in block.matches(words)} == expected
        found += len(expected)
    assert found > 50


def test_personal_data_places(spark):
    text = "\U0001f600 a.b@c.example.org, 10.0.0.255 or 1.2.3.256; 4111 1111 1111 1111, 4111 1111 1111 1112 +1 (234) 555-7713. IBAN GB82 WEST 1234 5698 7654 32"
    rows = personal_data.find_personal_data(spark.createDataFrame(rows_of([text, None, "1 2 " * 50_000]), SCHEMA)).collect()
    found = {k: [text[s.start:s.end] for s in rows[0][k]] for k in ("email", "ip", "card", "phone", "iban")}
    assert found == {"email": ["a.b@c.example.org"], "ip": ["10.0.0.255"], "card": ["4111 1111 1111 1111"], "phone": ["+1 (234) 555-7713"],
                     "iban": ["GB82 WEST 1234 5698 7654 32"]}
    assert not any(rows[1][1:]) and not any(rows[2][1:])


def test_account_numbers_end_at_their_countrys_length(spark):
    # Account numbers published as examples of their format, in made-up bank details.
    accounts = ["GB82 WEST 1234 5698 7654 32", "DE89370400440532013000", "NO93 8601 1117 947", "FR14 2004 1010 0505 0001 3M02 606"]
    texts = [f"{a} {after}" for a in accounts for after in ("BIC WESTGB22", "2026 EUR", "DE89 3704 0044 0532 0130 00", "")]
    rows = personal_data.find_personal_data(spark.createDataFrame(rows_of(texts), SCHEMA)).collect()
    found = {r.doc_id: [texts[r.doc_id][s.start:s.end] for s in r.iban] for r in rows}
    assert found == {i: [accounts[i // 4], *["DE89 3704 0044 0532 0130 00"] * (i % 4 == 2)] for i in range(len(texts))}


def test_license_phrases_and_notices(spark):
    notice = license_scan.NOTICES[3][1].replace("any", "each")
    texts = ["Under the MIT-License, or the mit license.", "word " * 300 + notice, None, "commit license", "..."]
    rows = license_scan.scan_licenses(spark.createDataFrame(rows_of(texts), SCHEMA)).orderBy("doc_id").collect()
    assert [r.n_words for r in rows] == [8, 300 + len(re.findall(r"\w+", notice)), 0, 2, 0]
    assert [[tuple(p) for p in r.phrases] for r in rows] == [[("mit", 2, 2, 6)], [], [], [], []]
    assert [n.label for n in rows[1].notices] == ["mit-permission"]


def test_shards_move_only_to_the_new_one(spark, odd_docs):
    rows = sharding.shard_rows(spark.range(20_000).withColumnRenamed("id", "doc_id"), 40).collect()
    assert all(r.grown_shard in (r.shard, 40) for r in rows)
    assert 300 < sum(r.grown_shard == 40 for r in rows) < 700
    sizes = Counter(r.shard for r in rows)
    assert min(sizes.values()) > 380 and max(sizes.values()) < 620
    assert {(r.shard, r.slot) for r in rows} == {(s, i) for s, n in sizes.items() for i in range(n)}
    assert sharding.shard_texts(odd_docs).count() == odd_docs.count()


def test_mix_meets_its_targets(spark):
    rng = random.Random(3)
    texts = [" ".join(prose(rng, rng.randrange(5, 60))) for _ in range(3000)]
    rows = [(i, t, "en", ("a", "b", None)[min(i % 10, 2)], 0, "") for i, t in enumerate(texts)]
    got = mixing.sample_to_targets(mixing.measured(spark.createDataFrame(rows, SCHEMA))).collect()
    total = sum(r.size for r in got)
    for source in ("a", "b", None):
        own = [r for r in got if r.source == source]
        assert abs(sum(r.taken for r in own) - own[0].target) < 60
        assert all(r.taken in (0, r.size, 2 * r.size, 3 * r.size) for r in own)
    assert sum({r.source: r.target for r in got}.values()) == pytest.approx(total)


def test_quality_ranks_unseen_texts(spark):
    rng = random.Random(4)
    x = quality.text_statistics(__import__("pyarrow").array(
        [" ".join(prose(rng, 80)) if i % 3 else " ".join([rng.choice(WORDS).upper() + "!!"] * 80) for i in range(600)]))
    y = [float(i % 3 > 0) for i in range(600)]
    model = quality.fit_quality(spark.createDataFrame([(s.tobytes(), v) for s, v in zip(x[:400], y, strict=False)], "stats binary, label double"))
    assert all((s >= quality.ACCEPTED) == (v == 1) for s, v in zip(model.score(x[400:]), y[400:], strict=True))


def test_language_of_unseen_texts(spark, odd_docs):
    rng = random.Random(5)
    texts = [(i, " ".join(w + "schen" if i % 2 else "la" + w for w in prose(rng, 30)), "de" if i % 2 else "fr", "", 0, "") for i in range(400)]
    got = language.identify_languages(spark.createDataFrame([*texts, (900, "12 !", "de", "", 0, ""), (901, None, "fr", "", 0, "")], SCHEMA)).collect()
    assert np.mean([r.lang_pred == ("de" if r.doc_id % 2 else "fr") for r in got if r.doc_id < 900]) > 0.98
    assert {r.lang_pred for r in got if r.doc_id >= 900} == {"und"}


def test_main_text_without_frame():
    page = ("<html><head><title>T</title><script>var a='</p>'</script></head><body><nav><a href=x>Menu</a></nav><article><h1>Title &amp; more</h1>"
            "<p>First <b>part</b><br>of it.<p>Second.</p><div class='comments'><p>I disagree.</p></div></article><aside>Related</aside><footer>End</footer></body>")
    model = html_text.fit_content([page] * 5)
    assert model.text(page) == "Title & more\n\nFirst part of it.\n\nSecond."
    assert model.text(None) == model.text("") == ""
    assert html_text.fit_content([]).text(page) == model.text(page)


def test_every_operator_takes_odd_and_empty_tables(spark, odd_docs, empty_docs):
    items = spark.createDataFrame([], "item_id bigint, text string")
    labels = spark.createDataFrame([], "doc_id bigint, quality int, toxic int")
    for docs in (odd_docs, empty_docs):
        n = docs.count()
        assert exact_dedup.equal_texts(docs).count() == n
        assert similar_texts.similar_texts(docs).count() == n
        assert personal_data.find_personal_data(docs).count() == n
        assert license_scan.scan_licenses(docs).count() == n
        assert mixing.sample_to_targets(mixing.measured(docs)).count() == n
        assert language.identify_languages(docs).count() == n
        assert quality.good_documents(docs, labels).count() == n
        assert decontamination.without_benchmark(docs, items).count() == n
        assert mixing.mixed_corpus(docs).columns == docs.columns
    pages = spark.createDataFrame([(1, "u", None), (None, None, "<p>")], "page_id bigint, url string, html string")
    assert [r.text for r in html_text.extract_text(pages).collect()] == ["", ""]
