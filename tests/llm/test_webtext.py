"""Articles in containers whose names suggest otherwise, and pages as browsers forgive them; made up for these tests."""

import tracemalloc

import pytest

from rillet.llm import webtext

LINES = [f"Sentence number {i}, with some words, and more of them. Another one follows here." for i in range(6)]
BODY = "".join(f"<p>{line}</p>" for line in LINES)
MENU = "<ul class='nav'>" + "".join(f"<li><a>Item {i}</a></li>" for i in range(8)) + "</ul>"
REMARK = "<div class='comments'><p>Nice, I liked this one very much. Thanks!</p></div>"


@pytest.mark.parametrize("page", [
    f"<body>{MENU}<div class='post has-sidebar'>{BODY}</div></body>",
    f"<body>{MENU}<div class='content comments-open'>{BODY}</div>{REMARK}</body>",
    f"<body><div class='page-with-header'>{MENU}{BODY}</div>{REMARK}</body>",
    f"<body><div class='main-content share-enabled'>{BODY}{REMARK}</div></body>",
    f"<body><div title=\"a hidden gem\">{BODY}</div><div hidden>{BODY}</div></body>",
    f"<body><form action='x'>{MENU}{BODY}<input></form></body>",
    f"<body><div class='sidebar'><main>{BODY}</main></div></body>",
])
def test_wrong_hints_cost_no_text(page):
    assert webtext.main_text(page) == "\n".join(LINES)


def test_stray_quotes_are_markup():
    assert webtext.main_text(f"<article><p class=\"x\"\">First, of all.</p>{BODY}</article>") == "\n".join(["First, of all.", *LINES])


def test_scores_choose_the_text(monkeypatch):
    page = f"<body><div>{MENU.replace('nav', 'list')}</div><div>{BODY}</div></body>"
    scores = webtext.path_scores
    assert webtext.main_text(page) == "\n".join(LINES)
    monkeypatch.setattr(webtext, "path_scores", lambda found: 1 / (scores(found) + 0.001))
    assert webtext.main_text(page).startswith("Item 0")


def test_deep_pages_need_little_memory():
    tracemalloc.start()
    assert webtext.main_text("<div>" * 50_000 + "deep text, yes." + "</div>" * 50_000) == "deep text, yes."
    assert tracemalloc.get_traced_memory()[1] < 200 << 20
    tracemalloc.stop()
    assert webtext.main_text(None) == webtext.main_text("<nav>menu</nav>") == ""
