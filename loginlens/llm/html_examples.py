"""Labelled training pages for the default block classifier.

Each page combines an article outline with a common page layout. All text is synthetic.
"""

from __future__ import annotations

import random
import re
from itertools import cycle, islice, product

_PROSE = (
    "The town council met on Monday to discuss the new footbridge, which will link the station "
    "with the old market. Work should begin in spring and last about a year."
).split()

# Each block is specified as "tag:word_count". A "+" after the tag adds an inline link.
_ARTICLES = (
    "h1:8 p:64 p:41 p:2 p:87 p:19",
    "h1:3 p:1",
    "h1:12 p:230",
    "h1:6 p:35 h2:2 p+:52 p:9 h2:5 p:120 p+:6 p:28",
    "h1:10 p:22 li:3 li:7 li:1 p+:45 blockquote:17 p:4",
    "h1:1 p:5 p:3 p:12 p:1 p:400 p:6",
    "h2:7 div:48 div+:75 pre:14 div:31",
    "h2:4 p:57 p+:3 p:26 p:140",
)


def _render_links(tag: str, *labels: str) -> str:
    return "".join(
        f'<{tag}><a href="/{label}">{label}</a></{tag}> ' for label in labels
    )


_BOILERPLATE_SNIPPETS = {
    "menu": f"<ul>{_render_links('li', 'Home', 'News', 'Local sport', 'Contact us')}</ul>",
    "bar": f"<div>{_render_links('span', 'Share', 'Print', 'Send by mail')}</div>",
    "more": f"<ul>{_render_links('li', 'Ten walks for a rainy day', 'Why the ferry is late again')}</ul>",
    "teaser": '<div>Read next: <a href="/next">The library reopens after its long repair</a></div>',
    "legal": 'Copyright Town Herald. All rights reserved. <a href="/terms">Terms of use</a>',
}

# Ads, notices and comments vary widely in length. In a layout, "~" is a placeholder for such text
# and "^" is a placeholder for a heading.
_FILLER_WORDS = (
    "I have heard this promise four times, so I will believe it when I see it.".split()
)
_FILLER_WORD_COUNTS = {"~": (1, 2, 4, 7, 12, 20, 35, 70, 160, 450), "^": range(1, 13)}

_LAYOUTS = (
    """<header><h1>^</h1><p>~</p></header><nav>{menu}</nav><main><article>{article}{bar}
    </article><section id="comments"><h3>^</h3><p>~</p><p>~</p></section></main>
    <aside><h2>^</h2><p>~</p>{more}</aside><footer>{legal}</footer>""",
    """<nav>{menu}</nav><div class="ad">~</div><article>{article}</article><footer>~</footer>""",
    """<header><h1>^</h1></header><article>{headline}<aside>~</aside>{body}</article>""",
    """<div class="cookie-notice"><p>~</p></div><div id="menu">{menu}</div>
    <div class="post">{article}<div class="advert">~</div>{more}</div>
    <div class="comments"><p>~</p><p>~</p></div><form><p>~</p></form><div>{legal}</div>""",
    """<div>{menu}</div><div><p>~</p></div><article>{bar}{article}{teaser}</article>
    <div><h3>^</h3><p>~</p><p>~</p></div><div>~</div><div>{legal}</div>""",
    """<div><h1>^</h1><p>~</p></div><article>{article}</article>
    <div><h2>^</h2><div><h4>^</h4><p>~</p></div></div>""",
    """<div>~</div><div id="content">{menu}{article}<aside><p>~</p></aside></div>
    <div class="sidebar"><h3>^</h3><p>~</p></div><div><p>~</p></div>""",
    """<div><p>~</p></div><main>{headline}<div class="entry">{body}</div>{more}<div>~</div></main>
    <div><p>~</p></div>""",
    """<header>{menu}<p>~</p></header><div>{article}</div><aside><h2>^</h2><p>~</p>{more}</aside>
    <footer><p>~</p></footer>""",
    """<div id="banner">~</div>{menu}<div>{article}</div><div class="footer">~</div>""",
    """<div>Town Herald</div><div>{menu}</div><div>{article}</div>{bar}<h3>See also</h3>{more}
    <div>{legal}</div>""",
    """<table><tr><td>Welcome{menu}</td><td>{article}{teaser}</td></tr>
    <tr><td>{bar}Last changed in May</td></tr></table>""",
)


def generate_labelled_pages() -> list[tuple[str, list[str]]]:
    """Generate training pairs of page HTML and the texts of its article blocks."""
    pages, rng = [], random.Random(0)

    def generate_filler(match: re.Match) -> str:
        return " ".join(
            islice(cycle(_FILLER_WORDS), rng.choice(_FILLER_WORD_COUNTS[match[0]]))
        )

    for layout, outline in product(_LAYOUTS, _ARTICLES):
        elements, texts = zip(
            *(_render_element(*block.split(":")) for block in outline.split())
        )
        parts = {"article": elements, "headline": elements[:1], "body": elements[1:]}
        html = layout.format(
            **_BOILERPLATE_SNIPPETS,
            **{name: "".join(part) for name, part in parts.items()},
        )
        pages.append((re.sub("[~^]", generate_filler, html), list(texts)))
    return pages


def _render_element(tag_spec: str, n_words: str) -> tuple[str, str]:
    words = list(islice(cycle(_PROSE), int(n_words)))
    tag = tag_spec.rstrip("+")
    html_parts = (
        words
        if tag_spec == tag
        else [*words[:-2], '<a href="/source">', *words[-2:], "</a>"]
    )
    return f"<{tag}>{' '.join(html_parts)}</{tag}>", " ".join(words)
