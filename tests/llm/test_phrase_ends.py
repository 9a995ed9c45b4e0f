"""Licence phrases before separators that regular expressions take for a line end."""

from __future__ import annotations

from ecopulse.llm import license_scan


def test_phrase_before_a_final_line_separator(spark):
    docs = spark.createDataFrame([(i, f"see the mit license {end}") for i, end in enumerate(["", "\u2028", "\u0085", "\n"])], "doc_id bigint, text string")
    found = docs.select("doc_id", license_scan.phrase_places(docs["text"]).alias("places")).orderBy("doc_id").collect()
    assert [[(p.label, p.places, p.first, p.last) for p in r.places] for r in found] == [[("mit", 1, 2, 2)]] * 4
