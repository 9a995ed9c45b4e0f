"""What surrounds an article goes, however long, and what lies in it stays; pages are made up for the tests."""

from __future__ import annotations

import pytest

from ecopulse.llm.html_text import ContentModel, fit_content

LONG = "This is a whole sentence that reads like the article itself. It has several parts, and it goes on for quite a while. " * 3
STORY = "<h1>Title of the story</h1><p>The first paragraph of the story is here. It has two sentences.</p>"
TRAINING = [f"<html><body><nav><a href=/>Home</a><a href=/a>News</a></nav><article><h1>Story {i}</h1><p>{LONG}</p><p>Short one.</p></article>"
            f"<footer>Imprint</footer></body></html>" for i in range(30)]


@pytest.fixture(scope="module", params=["untrained", "trained"])
def model(request):
    return ContentModel() if request.param == "untrained" else fit_content(TRAINING)


@pytest.mark.parametrize("frame", ["<aside>{}</aside>", "<footer>{}</footer>", "<form>{}</form>", "<div class='ad'>{}</div>", "<div id='cookie-notice'>{}</div>",
                                   "<section class='comments'><article>{}</article></section>", "<nav>{}</nav>", "<div class='sidebar'><div>{}</div></div>"])
def test_paragraphs_in_frames_go(model, frame):
    source = f"<html><body><article>{STORY}</article>{frame.format(f'<p>{LONG}</p>')}</body></html>"
    assert model.text(source) == "Title of the story\n\nThe first paragraph of the story is here. It has two sentences."


def test_tables_and_links_in_the_article_stay():
    source = f"<html><body><article>{STORY}<ul><li><a href=/x>Further reading</a></li></ul><table><tr><td>1</td><td>2</td></tr></table></article></body></html>"
    assert fit_content(TRAINING).text(source).split("\n\n")[2:] == ["Further reading", "1", "2"]


def test_a_form_around_the_page_is_no_frame(model):
    assert "two sentences" in model.text(f"<html><body><form id=page><main>{STORY}</main></form></body></html>")
    assert model.text("") == model.text(None) == ""
