import pytest

from fleetfolio.llm.block_rules import BlockRules
from fleetfolio.llm.html_blocks import Page
from fleetfolio.llm.main_text import with_main_text
from tests.llm.support import assert_colliding_columns_preserved, documents
from tests.support import collect_records

# All pages in this file are synthetic test data.
PROSE = " ".join(
    ["The pump was taken out of service in the spring, and it is now back at work."] * 3
)
COMMENT_TEXT = " ".join(
    ["We think that this is one of the best things on the site, and we will be back."]
    * 3
)
MENU_HTML = '<ul><li><a href="/">Home</a><li><a href="/about">About us</a></ul>'
ARTICLE_HTML = f"<h1>Pumps</h1><p>Short start.<p>{PROSE}</p><h2>Later</h2><p>{PROSE}</p><p>Short end.</p>"
EXPECTED_BLOCKS = ["Pumps", "Short start.", PROSE, "Later", PROSE, "Short end."]


def extract_main_blocks(html):
    return [
        block.text
        for block, _, _, is_main in BlockRules().classify(Page(html))
        if is_main
    ]


@pytest.mark.parametrize(
    "page",
    [
        f"<header><h1>Site</h1></header><nav>{MENU_HTML}</nav><article>{ARTICLE_HTML}</article><aside><p>{COMMENT_TEXT}</aside>",
        f"<main><article>{ARTICLE_HTML}<section id=comments><article><p>{COMMENT_TEXT}</article></section></article><p>More</main>",
        f"<div class='cookieNotice'><p>{COMMENT_TEXT}</div><div>{ARTICLE_HTML}</div><div class='reader-comments'><p>{COMMENT_TEXT}</div>",
        f"<div>{MENU_HTML}</div><div>Buy now</div><div>{ARTICLE_HTML}</div><div><p>Sign up today</p></div><div>© Pumps</div>",
        f"<body class=has-sidebar><form><div class=with-sidebar>{MENU_HTML}<div>{ARTICLE_HTML}</div></div></form>",
        f"<table><tr><td>{MENU_HTML}<td>{ARTICLE_HTML}<td>Weather: fine</table>",
        f"<div>{ARTICLE_HTML.replace('<h2>', '<div class=ad>Buy now</div><h2>')}<form><p>Your name<input></form></div>",
        f"<article>{ARTICLE_HTML.replace('<h1>Pumps</h1>', '<header><h1>Pumps</h1><p>By us</header>')}"
        f"<div><h3>See also</h3>{MENU_HTML}</div></article>",
    ],
)
def test_extracts_article_across_layouts(page):
    assert extract_main_blocks(page) == EXPECTED_BLOCKS


@pytest.mark.parametrize("tag", ["article", "main"])
def test_teaser_in_semantic_tag_does_not_replace_main_content(tag):
    assert (
        extract_main_blocks(
            f"{MENU_HTML}<div>{ARTICLE_HTML}</div><{tag}><p>Read on</p></{tag}>"
        )
        == EXPECTED_BLOCKS
    )
    titled_teaser = f"<{tag}><h1>Valves</h1><p>{COMMENT_TEXT}</{tag}>"
    assert extract_main_blocks(
        f"{MENU_HTML}<div>{ARTICLE_HTML}</div>{titled_teaser}"
    ) == [*EXPECTED_BLOCKS, "Valves", COMMENT_TEXT]
    chinese_text = "泵已经修好了。" * 20
    assert chinese_text in extract_main_blocks(
        f"<div><p>{chinese_text}</div><{tag}><h1>Valves</h1></{tag}>"
    )


def test_short_blocks_are_classified_in_second_pass():
    classified = list(
        BlockRules().classify(
            Page(f"<div>Menu{MENU_HTML}</div><div><p>{PROSE}<p>So.<p>{PROSE}</div>")
        )
    )
    expected = [
        ("ambiguous", False),
        ("bad", False),
        ("bad", False),
        ("good", True),
        ("ambiguous", True),
        ("good", True),
    ]
    assert [
        (first_pass, is_main) for _, _, first_pass, is_main in classified
    ] == expected


def test_strips_markup_and_decodes_html_entities():
    page = (
        """<TITLE>no</TITLE><ARTICLE><P title="a > b">caf&eacute; &amp;lt; <b>bo</b>ld\n\t1 < 2&#33;<!-- <p>no -->
        <script>var p = "</p>no";</script><span hidden>no</span><br>next &#"""
        + "9" * 5000
        + ";</i></p><p"
    )
    assert extract_main_blocks(page) == ["café &lt; bold 1 < 2!", "next �"]


def test_preserves_paragraphs_in_unknown_language():
    assert extract_main_blocks(
        f"{MENU_HTML}<div><p>泵已经修好了。</p><p>明天开始工作。谢谢。</p></div>"
    ) == ["泵已经修好了。", "明天开始工作。谢谢。"]


def test_with_main_text_handles_edge_cases(spark):
    cases = [
        (None, ""),
        ("", ""),
        (MENU_HTML, ""),
        ("<p>Twice", "Twice"),
        ("<p>Twice", "Twice"),
    ]
    cases += [("<div>" * 20_000 + f"<p>{PROSE}" * 5000, "\n".join([PROSE] * 5000))]
    rows = collect_records(
        with_main_text(
            documents(
                spark, [(page, "old") for page, _ in cases], "html string, text string"
            )
        )
    )
    assert [row["text"] for row in rows] == [text for _, text in cases]
    assert_colliding_columns_preserved(rows)
