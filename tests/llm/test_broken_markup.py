"""Malformed pages keep their text and take time in line with their length; the pages are made up for the tests."""

from __future__ import annotations

import time

import pytest

from ecopulse.llm.html_text import ContentModel, Page


@pytest.mark.parametrize("piece", ['<a "', "<a '\"", "<div>", "<div class='a\">", "<foo></bar>", "<p><foo>", "<li><b>", "<!x", "<?x", "<", "</", "<td><foo>"])
@pytest.mark.parametrize("end", ["", "'>", '">'])
def test_time_grows_with_length(piece, end):
    source = piece * (300_000 // len(piece)) + end
    begun = time.process_time()
    Page(source)
    assert time.process_time() - begun < 6


def test_text_around_an_unclosed_quote_stays():
    source = "<article><p>First part of it.</p><p title='open>Second part of it.</p><p>Third part of it.</p></article>"
    assert ContentModel().text(source) == "First part of it.\n\nSecond part of it.\n\nThird part of it."


def test_text_after_the_last_tag_stays():
    assert [text for _, text in Page("<p>one</p>two &amp; 1 < 2 <b").runs] == ["one", "two & 1 < 2 <b"]
    assert [text for _, text in Page("<p>one</p>two <!-- three").runs] == ["one", "two"]
    assert [text for _, text in Page("plain").runs] == ["plain"]


@pytest.mark.parametrize("page", ["<body>{}</body>", "<body><article>{}</article></body>", "<body><div>{}</div><main><p>The end of it.</p></main></body>"])
def test_pages_of_thousands_of_elements_keep_their_text(page):
    pieces = "<p>A sentence of this long story, which goes on for a while. It has another one.</p><div>*</div>" * 5000
    text = ContentModel().text(page.format(pieces))
    assert text.count("A sentence of this long story, which goes on for a while. It has another one.") == 5000
