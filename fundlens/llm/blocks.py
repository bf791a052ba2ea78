"""HTML pages as sequences of leaf blocks with features, and labelled pages to learn from."""

from __future__ import annotations

import random
import re
from dataclasses import dataclass
from html import escape
from html.parser import HTMLParser

#: Elements that begin and end a block of text; any other element runs on inside its block.
BLOCK = frozenset("""address article aside blockquote body button caption center dd details dialog dir div dl dt fieldset
figcaption figure footer form frameset h1 h2 h3 h4 h5 h6 head header hgroup hr html iframe legend li main menu nav
noscript object ol optgroup option p pre search section select summary table tbody td template textarea tfoot th thead
title tr ul video audio canvas svg""".split())
#: Elements whose text a reader never sees as part of the page.
HIDDEN = frozenset("script style head title noscript template iframe object svg canvas video audio select textarea "
                   "annotation annotation-xml".split())
#: Elements that may stand in a head; anything else ends a head that was left open.
IN_HEAD = frozenset("base basefont bgsound link meta noframes noscript script style template title".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: An opening tag closes an open element of its own kind first, as browsers do.
CLOSES = {"p": {"p"}, "li": {"li", "p"}, "dt": {"dt", "dd", "p"}, "dd": {"dt", "dd", "p"}, "td": {"td", "th", "p"},
          "th": {"td", "th", "p"}, "tr": {"tr", "td", "th", "p"}, "option": {"option"}}
MARK = "data-main-text"


@dataclass
class Block:
    text: str
    path: tuple[str, ...]
    link_chars: int
    main: bool


class BlockParser(HTMLParser):
    """Collects the visible blocks of a page; never fails on broken markup."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        self.open: list[tuple[str, tuple[str, ...], bool]] = []
        self.held: list[str] = []
        self.hidden = self.links = self.link_chars = 0

    def end_block(self) -> None:
        if self.held:
            text = " ".join("".join(self.held).split())
            if text:
                path = tuple(name for _, names, _ in self.open for name in names)
                main = next((m for _, _, m in reversed(self.open) if m is not None), False)
                self.blocks.append(Block(text, path, self.link_chars, main))
            self.held, self.link_chars = [], 0

    def end_head(self) -> None:
        """Close the head if it is the innermost open element."""
        if self.open and self.open[-1][0] == "head":
            self.leave(len(self.open) - 1)

    def handle_starttag(self, tag, attrs):
        if tag == "body":
            self.leave(next((i for i, (name, _, _) in enumerate(self.open) if name == "head"), len(self.open)))
        elif tag not in IN_HEAD:
            self.end_head()
        if tag in BLOCK:
            self.end_block()
            for i in range(len(self.open) - 1, max(-1, len(self.open) - 8), -1):
                if self.open[i][0] in CLOSES.get(tag, {"p"}):
                    self.leave(i)
                elif self.open[i][0] in BLOCK:
                    break
        elif tag == "br":
            self.held.append(" ")
        if tag in VOID:
            return
        names, main = [tag], None
        for key, value in attrs:
            if key in ("class", "id", "role"):
                names += [f".{word}" for word in re.findall(r"[a-z]+", (value or "").lower())[:12]]
            elif key == MARK:
                main = value == "1"
        self.open.append((tag, tuple(names), main))
        self.hidden += tag in HIDDEN
        self.links += tag == "a"

    def finish(self) -> None:
        """Take in what an unfinished tag held back, and end the last block."""
        super().close()
        self.end_block()

    def leave(self, at: int) -> None:
        for tag, _, _ in self.open[at:]:
            self.hidden -= tag in HIDDEN
            self.links -= tag == "a"
        del self.open[at:]

    def handle_endtag(self, tag):
        if tag in BLOCK:
            self.end_block()
        for i in range(len(self.open) - 1, -1, -1):
            if self.open[i][0] == tag:
                self.leave(i)
                return

    def handle_data(self, data):
        if data.strip():
            self.end_head()
        if not self.hidden:
            self.held.append(data)
            if self.links:
                self.link_chars += len(data)


def page_blocks(html: str) -> list[Block]:
    parser = BlockParser()
    parser.feed(html)
    parser.finish()
    return parser.blocks


def block_features(blocks: list[Block]) -> list[list[str]]:
    """Names of the features of each block: ancestors, length, links and signs."""
    rows = []
    for i, block in enumerate(blocks):
        words, length = block.text.count(" ") + 1, len(block.text)
        linked = 4 * block.link_chars // max(1, length)
        row = ["bias", f"words{min(8, words.bit_length())}", f"links{min(4, linked)}",
               f"stop{int(block.text[-1] in '.!?…')}", *{f"in {name}" for name in block.path}]
        tags = [name for name in block.path if name[0] != "."]
        row.append(f"leaf {tags[-1] if tags else ''}")
        if "©" in block.text or "copyright" in block.text[:200].lower():
            row.append("rights")
        row += ["first"] * (i == 0) + ["last"] * (i == len(blocks) - 1)
        rows.append(row)
    return rows


#: Names that sites commonly give to the parts of a page.
MAIN_NAMES = ["content", "post", "entry", "story", "article", "text", "body", "main", "post-content", "entry-content",
              "article-body"]
OTHER_PARTS = {
    "menu": ["menu", "navbar", "navigation", "breadcrumb", "breadcrumbs", "topbar", "nav-links", "tabs"],
    "header": ["header", "site-header", "masthead", "banner", "branding"],
    "footer": ["footer", "site-footer", "bottom", "copyright", "legal"],
    "sidebar": ["sidebar", "widget", "related", "recommended", "popular", "more", "trending", "tags", "share", "social"],
    "notice": ["cookie", "cookies", "consent", "notice", "gdpr", "alert", "popup", "modal", "newsletter", "subscribe",
               "paywall"],
    "advert": ["ad", "ads", "advert", "advertisement", "promo", "sponsor", "sponsored", "banner-ad"],
    "comments": ["comments", "comment", "comment-list", "replies", "discussion", "responses", "reader-comments"],
}
ELEMENTS = {"menu": ["nav", "div", "ul"], "header": ["header", "div"], "footer": ["footer", "div"],
            "sidebar": ["aside", "div", "section"], "notice": ["div", "section", "dialog", "aside"],
            "advert": ["div", "aside", "ins"], "comments": ["section", "div", "ol"]}


def labelled_page(sentences: list[str], rng: random.Random) -> str:
    """A page in a random common layout around the given sentences, its main text marked for the parser."""

    def some(least: int, most: int) -> str:
        return escape(" ".join(rng.choice(sentences) for _ in range(rng.randint(least, most))))

    def links(n: int) -> str:
        return "".join(f"<li><a href='#'>{escape(rng.choice(sentences)[:rng.randint(3, 40)])}</a></li>" for _ in range(n))

    def other(kind: str) -> str:
        element, name = rng.choice(ELEMENTS[kind]), rng.choice(OTHER_PARTS[kind])
        attribute = f' {rng.choice(["class", "id"])}="{name}"' if rng.random() < 0.8 or element in ("div", "ul", "ol", "section") else ""
        if kind == "comments":
            inner = "".join(rng.choice(["<p>{}</p>", "<div class='comment'><p>{}</p></div>", "<li>{}</li>"]).format(some(1, 5))
                            for _ in range(rng.randint(1, 5)))
        elif kind in ("menu", "sidebar") and rng.random() < 0.7:
            inner = f"<ul>{links(rng.randint(2, 8))}</ul>"
        elif kind == "footer":
            inner = f"{rng.choice(['&copy; ', '', 'Copyright '])}{some(1, 2)}"
        else:
            inner = rng.choice(["{}", "<p>{}</p>", "<p>{}</p><button>OK</button>"]).format(some(1, 3))
        if kind == "notice" and rng.random() < 0.4:
            return f'<form {MARK}="0">{inner}<label>Email</label><input><button>Send</button></form>'
        return f'<{element}{attribute} {MARK}="0">{inner}</{element}>'

    def part() -> str:
        kind = rng.random()
        if kind < 0.75:
            return rng.choice(["<p>{}</p>", "<p><b>{}</b></p>", "<p>{}"]).format(some(1, 7))
        if kind < 0.85:
            return f"<h{(n := rng.randint(2, 4))}>{some(1, 1)}</h{n}>"
        if kind < 0.92:
            return "<ul>" + "".join(f"<li>{some(1, 2)}</li>" for _ in range(rng.randint(2, 5))) + "</ul>"
        return rng.choice(["<blockquote>{}</blockquote>", "<pre>{}</pre>", "<table><tr><td>{}</td></tr></table>",
                           "<figure><figcaption>{}</figcaption></figure>", "<div>{}</div>"]).format(some(1, 3))

    body = [part() for _ in range(rng.randint(1, 10))]
    for kind in ("advert", "sidebar", "notice", "comments"):
        if rng.random() < 0.15:
            body.insert(rng.randint(0, len(body)), other(kind))
    title = f"<h1>{some(1, 1)}</h1>" if rng.random() < 0.8 else ""
    element = rng.choice(["article", "article", "main", "div", "section"])
    name = f' class="{rng.choice(MAIN_NAMES)}"' if element in ("div", "section") or rng.random() < 0.3 else ""
    main = f'<{element}{name} {MARK}="1">{title}{"".join(body)}</{element}>'
    before = [other(k) for k in ("header", "menu", "notice", "advert", "sidebar") if rng.random() < 0.45]
    after = [other(k) for k in ("comments", "sidebar", "advert", "notice", "footer") if rng.random() < 0.45]
    return f"<html><body>{''.join(before)}{main}{''.join(after)}</body></html>"
