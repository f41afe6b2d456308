"""Tests for main text extraction by wrapper induction, using synthetic sites."""

from __future__ import annotations

import html
import random
import re
from functools import cache
from itertools import product

import pyarrow.parquet as pq
import pytest

from capweave.llm.pages.extraction import extract_main_text
from capweave.llm.pages.shapes import TreeMatcher
from tests.llm.corpus import TextGenerator
from tests.support import assert_rows_equal, table

LINKS = "<ul><li><a href=/a>{one}</a><li><a href=/b>{two}</a></ul>"
NOTICE = "We keep no liability for anything that is said on these pages."
LAYOUTS = {
    "semantic": (
        "<html><head><title>{title}</title><style>p{{}}</style><script>'</p>'</script><body>"
        f"<header><h1>Site</h1><nav>{LINKS}</nav></header><div class='ad'>{{aside}}</div><main>"
        "<article><header><h1>{title}</h1></header>{body}<div class='share-bar'>{one}</div>"
        "</article><section id='comments'><article><p>{remark}</p></article></section></main>"
        "<aside><p>{aside}</p></aside><form><label>{two}</label></form><footer>{aside}</footer>"
    ),
    "nameless": (
        f"<div><div>{LINKS}</div><div>{NOTICE}</div><div><h1>{{title}}</h1>{{body}}"
        f"<div>Send this to a friend</div></div><div><p>{NOTICE} {NOTICE}</p></div></div>"
    ),
    "opaque classes": (
        f"<div class=k>{LINKS}</div><div class=m><div class=t><h1>{{title}}</h1></div>"
        "<div class=b>{body}</div><div class=r><h3>Readers say</h3><p>{aside}</p></div></div>"
        f"<div class=z><p>{{aside}}</p></div><div class=f>{NOTICE}</div>"
    ),
    "table": (
        f"<table><tr><td colspan=2>{NOTICE}<tr><td>{LINKS}<td><h1>{{title}}</h1>{{body}}"
        "<tr><td>Imprint</table>"
    ),
    "unmarked comments": (
        f"<div>{LINKS}</div><div><div><h2>{{title}}</h2>{{body}}</div><div>"
        + "<div><div>{one}</div><p>{remark}</p></div>" * 2
        + "</div></div>"
    ),
    "labelled boxes": (
        "<div><h1>{title}</h1><div><small>Advertisement</small><p>{aside}</p></div>{body}"
        "<div><h3>2 Comments</h3><p>{remark}</p></div></div>"
    ),
    "generated classes": (
        f"<div class=x{{one}}{{two}}><h1>{{title}}</h1>{{body}}<div class=y{{two}}{{one}}>{NOTICE}"
    ),
    "notices with counters": (
        "<div><div>Welcome back, you are visitor {count} today.</div><h1>{title}</h1>{body}"
        "<div>{count} ms were spent making this page.</div></div>"
    ),
    "wrapped in a form": (
        f"<form><div class='page has-sidebar'><div id=menu>{LINKS}</div><div class=post>"
        "<h1>{title}</h1>{body}</div><div id=sideBarRight class=sidebar>{remark}</div></div></form>"
    ),
}
# Layouts where the article is nested in an element that looks like boilerplate.
MISLEADING_LAYOUTS = {
    "wrapper named after its sidebar": (
        "<div class='layout sidebar-right'><div class=post><h2>{title}</h2>{body}</div>"
        "<div class=sidebar><p>{aside}</p></div></div>"
    ),
    "state classes": (
        "<div class='page nav-open'><article class='post comments-open'><h2>{title}</h2>{body}"
        "</article><div class=comments><p>{remark}</p><p>{remark}</p></div></div>"
    ),
    "outweighed by comments": (
        "<form><div class=ad-supported><h1>{title}</h1>{body}</div></form>"
        "<div class=comments><p>{remark}</p><p>{remark}</p><p>{remark}</p></div>"
    ),
    "menu never closed": "<nav><a href=/>{one}</a><article><h1>{title}</h1>{body}</article>",
    "section named by topic": "<article><h1>{title}</h1><section id=social-life>{body}</section>",
    "title in a header": "<div class=post><header><h1>{title}</h1></header>{body}</div>",
}
# Boilerplate nested inside the article.
BOILERPLATE_SNIPPETS = [
    "<div aria-label=Advertisement><p>{aside}</p></div>",
    "<div aria-hidden=true><p>{aside}</p></div>",
    "<div role='Complementary note'>{aside}</div>",
    "<div itemprop=comment><p>{remark}</p></div>",
    "<ol class=commentlist><li>{remark}</ol><div class=adbox>{one}</div><p id=cookiebar>{two}</p>",
    "<h3>3 Kommentare</h3><div><b>{one}</b><p>{remark}</p></div><div><p>{aside}</p></div>",
]


def make_site(layout, count, seed=0):
    """Return (markup, article text) pairs for a layout template or layout name."""
    generator = TextGenerator(seed)
    pages = []
    layout = LAYOUTS.get(layout, layout)
    for page_number in range(count):
        title, paragraphs = generator.sentence(), generator.prose().split("\n")
        parts = {
            "one": generator.word(),
            "two": generator.word(),
            "aside": generator.sentence(),
        }
        body = "".join(f"<p>{paragraph}" for paragraph in paragraphs) + "</p>"
        markup = layout.format(
            title=title, body=body, remark=generator.prose(), count=page_number, **parts
        )
        pages.append((markup, " ".join([title, *paragraphs])))
    return pages


def make_pages_with_fragment(fragment, fragment_text, count, tag="article"):
    """Build pages whose article ends with a fragment, filling ``{}`` with a per-page sentence."""
    pages = make_site(
        f"<div>{LINKS}</div><{tag}><h1>{{title}}</h1>{{body}}PART</{tag}>", count
    )
    sentences = [TextGenerator(n).sentence() for n in range(100, 100 + count)]
    return [
        (
            markup.replace("PART", fragment.format(sentence)),
            f"{article} {fragment_text.format(sentence)}",
        )
        for (markup, article), sentence in zip(pages, sentences)
    ]


def make_site_with_near_duplicates(layout, copies):
    (markup, article), *other_pages = make_site(layout, 7)
    suffix = " ".join(article.split()[-3:])
    return [
        (markup.replace(suffix, f"{suffix} v{n}"), f"{article} v{n}")
        for n in range(copies)
    ] + other_pages


def make_pages_with_long_intros():
    generator = TextGenerator(3)
    layout = "<div><h1>{}</h1><p>{}</p></div><div><p>{}<p>{}</div>"
    parts = [
        [generator.sentence(), *(generator.paragraph() for _ in range(3))]
        for _ in range(6)
    ]
    return [(layout.format(*page), " ".join(page)) for page in parts]


def append_to_articles(pages, fragment, fragment_text):
    ending = f"{fragment}</p><div"
    return [
        (page.replace("</p><div", ending), f"{text} {fragment_text}")
        for page, text in pages
    ]


# Article fragments that look like boilerplate or template markup, mapped to their expected text.
CONTENT_FRAGMENTS = {
    "<section><h2>Immune responses</h2><p>{}</p></section>": "Immune responses {}",
    "<div><h2>Age-related decline</h2><p>{}</p></div>": "Age-related decline {}",
    "<section id=market-share><h2>Market</h2><p>{}</p></section>": "Market {}",
    "<div id=market-share><p>{}</p></div>": "{}",
    "<h2>Ingredients</h2><ul><li>{}</ul>": "Ingredients {}",
    "<table><tr><th>Price<tr><td>{}</table>": "Price {}",
    "<h2>Sources</h2><ol><li><a href=/s>{}</a></ol>": "Sources {}",
}
SINGLE_PAGES = [
    ("<p>A&amp;B &lt;i&gt; &#233;&#x41;&eacute;\n\t x</p>", "A&B <i> éAé x"),
    (
        "<p>un<b>brok</b>en<br>line<p>and <a href=/>link</a> too",
        "unbroken line and link too",
    ),
    (
        "<h2>a</h2><ul><li>b<li>c</ul><table><tr><td>d<td>e</table><pre>f\ng",
        "a b c d e f g",
    ),
    ("<p>a<!-- <p>b --><span hidden>c</span><svg><text>d</text></svg></p></div>", "a"),
    ("plain 1 < 2 text", "plain 1 < 2 text"),
    ("<![odd[x]]><?php y ?><p>a<script>never closed", "a"),
    ("<div>a<noscript><div>b</div>c</noscript> d<svg/> e</div>", "a d e"),
    ("<p title='x>y'>a <span class=ad><span>b</span>c</span>d", "a d"),
    ("a &#" + "9" * 5_000 + ";", "a \ufffd"),
    *((f"kept{unclosed * 100_000}", "kept") for unclosed in ("<a ", "<!--", "<a b='")),
    ("<article><p>a</p><article><p>a reader's remark</p></article></article>", "a"),
    ("<nav>only a menu</nav>", ""),
    ("<p>a</p><section><h2>Related work</h2><p>b</p></section>", "a Related work b"),
    (
        "<article><p>a</p><h2>Comments</h2><p>start with #</p>",
        "a Comments start with #",
    ),
    ("<div>" * 5_000 + "deep", "deep"),
    ("<article>" + "<p>a</p><h2>b</h2>" * 20_000, " ".join("ab" * 20_000)),
]
BOILERPLATE_LAYOUT = "<article><h1>{title}</h1>{body}INSERT</article>"
LONG_NOTICE_LAYOUT = (
    f"<div><h1>{{title}}</h1>{{body}}<div>Visitor {{count}}. {NOTICE * 4}</div></div>"
)

# Each entry is a separate host with a list of (markup, expected text) pairs.
SITES = {
    **{
        f"{name}, {n} pages": make_site(name, n)
        for name, n in product(LAYOUTS, (2, 3, 20))
    },
    **{
        f"{name}, {n} pages": make_site(MISLEADING_LAYOUTS[name], n)
        for name, n in product(MISLEADING_LAYOUTS, (1, 3, 20))
    },
    **{
        f"{snippet[:30]} goes, {n} pages": make_site(
            BOILERPLATE_LAYOUT.replace("INSERT", snippet), n
        )
        for snippet, n in product(BOILERPLATE_SNIPPETS, (1, 20))
    },
    **{
        f"{fragment[:30]} stays in {tag}, {n} pages": make_pages_with_fragment(
            fragment, CONTENT_FRAGMENTS[fragment], n, tag
        )
        for fragment, n, tag in product(
            CONTENT_FRAGMENTS, (1, 4, 20), ("article", "div")
        )
    },
    **{
        f"{name} is no article": [
            (markup, "")
            for markup, _ in make_site(
                f"<article></article><div class='{name}'>{{body}}</div>", 6
            )
        ]
        for name in ("comments", "comment-list", "userComments", "sidebar left")
    },
    **{
        f"{name}, {n} near copies": make_site_with_near_duplicates(name, n)
        for name, n in product(LAYOUTS, (40, 300))
    },
    **{
        f"{depth} deep": make_site("<div>" * depth + LAYOUTS["semantic"], 2)
        for depth in (99, 5_000)
    },
    **{
        f"long notice, {n} pages": make_site(LONG_NOTICE_LAYOUT, n) for n in range(2, 8)
    },
    **{f"single page {n}": [page] for n, page in enumerate(SINGLE_PAGES)},
    "several layouts and copies": [
        *(page for n, layout in enumerate(LAYOUTS) for page in make_site(layout, 6, n)),
        *make_site("nameless", 2, 1)[1:] * 30,
    ],
    "a frame for every page": [
        (markup + "<div>" * depth + "<h6></h6>", article)
        for depth, (markup, article) in enumerate(make_site("nameless", 6))
    ],
    "alone, so without alignment": [
        (markup, f"{article} Send this to a friend")
        for markup, article in make_site("nameless", 1)
    ],
    "long introductions": make_pages_with_long_intros(),
    "versions only": [
        append_to_articles(make_site("semantic", 1), f" v{n}", f"v{n}")[0]
        for n in range(8)
    ],
    "a common line": make_site("semantic", 2, 1)
    + append_to_articles(make_site("semantic", 10), "<p>Amen.", "Amen."),
    "a line in every article": make_site(f"<div>{{title}}{{body}}<p>{NOTICE}</div>", 7),
    "one in a hundred, unlike": make_site("semantic", 600)
    + make_site("nameless", 6, 1),
    "one in a hundred, alike": make_site("notices with counters", 600)
    + make_site("nameless", 6, 1),
}
CRAWL_SCHEMA = "page_id bigint, url string, html string, text string"


@pytest.fixture(scope="module")
def extracted(spark):
    rows = [
        (page_id, f"http://{host}.net/", *page)
        for host, pages in enumerate(SITES.values())
        for page_id, page in enumerate(pages)
    ]
    result_rows = extract_main_text(
        table(spark, CRAWL_SCHEMA, rows).repartition(4)
    ).collect()
    return {(row.url, row.page_id): row.text for row in result_rows}


@pytest.mark.parametrize(("host", "name"), enumerate(SITES))
def test_removes_boilerplate_and_keeps_article(extracted, host, name):
    for page_id, (_, article) in enumerate(SITES[name]):
        assert extracted[f"http://{host}.net/", page_id] == article


def test_extracts_sample_articles_with_and_without_semantic_markup(spark, medium_dir):
    rows = []
    for page in pq.read_table(f"{medium_dir}/pages.parquet").to_pylist():
        article_html = re.search("(?s)<article>(.*)</article>", page["html"])[1]
        plain_text = re.sub(
            "<[^>]*>", "", re.sub(r"</?(?:p|br|h\d|li)>", " ", article_html)
        )
        article = " ".join(html.unescape(plain_text).split())
        container_pattern = r"<(/?)(?:article|aside|div|footer|main|nav)\b[^>]*>"
        generic_html = re.sub(container_pattern, r"<\1div>", page["html"])
        rows += [
            (0, page["url"], page["html"], article),
            (1, "http://bare.net/", generic_html, article),
        ]
    crawl_df = table(spark, CRAWL_SCHEMA, rows)
    assert_rows_equal(extract_main_text(crawl_df), crawl_df.drop("html"))


def test_tree_matching_agrees_with_recursive_reference():
    rng = random.Random(0)

    def random_tree(depth):
        children = (
            random_tree(depth - 1) for _ in range(rng.randint(0, 5) if depth else 0)
        )
        return rng.choice("aab"), tuple(children)

    def serialize(tree):
        return " ".join([f"{tree[0]}:{len(tree[1])}", *map(serialize, tree[1])])

    def match_trees(left, right):
        return 1 + match_children(left[1], right[1]) if left[0] == right[0] else 0

    @cache
    def match_children(left_nodes, right_nodes):
        if not left_nodes or not right_nodes:
            return 0
        paired_score = match_trees(left_nodes[0], right_nodes[0]) + match_children(
            left_nodes[1:], right_nodes[1:]
        )
        return max(
            paired_score,
            match_children(left_nodes[1:], right_nodes),
            match_children(left_nodes, right_nodes[1:]),
        )

    for _ in range(300):
        left, right, matcher = random_tree(3), random_tree(3), TreeMatcher()
        page = matcher.add(serialize(left))
        template = matcher.add(serialize(right))
        assert matcher.match(page, template) == match_trees(left, right)
        shared_slots = set(matcher.slots(page, template)) & set(
            matcher.slots(template, template)
        )
        assert len(shared_slots) == max(match_trees(left, right), 1)


def test_tree_matching_handles_shifted_siblings_and_deep_nesting():
    matcher = TreeMatcher()
    siblings = " a:0 b:0" * 500
    shifted = matcher.add(f"body:1301{' x:0' * 300}{siblings} y:0"), matcher.add(
        f"body:1001{siblings} z:0"
    )
    assert matcher.match(*shifted) == 1001
    assert (
        matcher.match(*(matcher.add("div:1 " * 5000 + leaf) for leaf in ("a:0", "b:0")))
        == 5000
    )


@pytest.mark.usefixtures("either_size")
def test_preserves_rows_with_skewed_host_and_edge_cases(spark):
    pages = [
        (f"http://hot.net/{n}", *page)
        for n, page in enumerate(make_site("nameless", 150))
    ]
    pages += [
        (f"http://small.net/{n}", *page)
        for n, page in enumerate(make_site("table", 3, 1))
    ]
    pages += [
        (None, "<p>lost", "lost"),
        ("no url", None, ""),
        ("http://hot.net/", "", ""),
    ]
    rows = [(n or None, *page) for n, page in enumerate(pages)]
    crawl_df = table(
        spark,
        f"{CRAWL_SCHEMA}, page int, blocks int",
        rows + rows[5:7] + rows[9:10] * 45,
    )
    assert_rows_equal(
        extract_main_text(crawl_df), crawl_df.select("page_id", "url", "text")
    )
