"""Main text of web pages: the article without the page around it."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

# Frequent function words of English, German, French, Spanish, Italian and Portuguese.
STOP_WORDS = frozenset("""
a an and are as at be by for from has he in is it of on that the this to was were which with you
auf das dem den der des die ein eine er es für im ist mit nicht sich sie und von war wie zu zur
au aux ce dans de des du elle en est et il la le les leur mais ne par pas pour qui que sur un une
como con del el ella los las lo más no para pero por se su una y
che di il per sono non una ma dei della nel
ao da do dos e em não os uma o
""".split())

# Elements that hold no running text of the article.
_SILENT = {"head", "script", "style", "noscript", "template", "iframe", "svg", "object", "form", "button",
           "select", "textarea", "nav", "footer", "aside", "dialog", "menu"}
_BLOCK = {"address", "article", "blockquote", "body", "br", "caption", "center", "dd", "details", "div", "dl", "dt",
          "fieldset", "figcaption", "figure", "h1", "h2", "h3", "h4", "h5", "h6", "header", "hr", "html", "li", "main",
          "ol", "p", "pre", "section", "summary", "table", "tbody", "td", "tfoot", "th", "thead", "tr", "ul"} | _SILENT
# Elements that end where the next block, or the next of their kind, begins.
_LOOSE = {"p", "li", "dt", "dd", "tr", "td", "th", "h1", "h2", "h3", "h4", "h5", "h6"}
_HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
# Words in a class, id or role that name a part of the page beside the article.
_BESIDE = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|nav\w*|menu|breadcrumbs?|sidebar|side|comments?|disqus|"
    r"respond|repl(?:y|ies)|footer|foot|masthead|site-?header|page-?header|contentinfo|complementary|search|cookies?|"
    r"consent|gdpr|notices?|alert|popup|modal|overlay|newsletter|subscribe|signup|login|share|sharing|social|related|"
    r"recommend\w*|widget|toolbar|pagination|pager|skip)(?:$|[\s_-])", re.IGNORECASE)
# A class or id of a part that may hold articles of its own: comments of readers, or teasers of other pages.
_APART = re.compile(
    r"(?:^|\s)(?:(?:comments?|respond|repl(?:y|ies))(?:[_-](?:list|area|section|thread|wrapper|container|box|body))?|"
    r"disqus_thread|(?:related|recommended)(?:[_-](?:posts|articles|stories|links|content|news|items|section))?)(?:$|\s)",
    re.IGNORECASE)
# Classes of reader comments.  As an id these words often name a chapter.
_COMMENTS = re.compile(r"(?:^|\s)(?:comment[_-]?list|(?:user|customer|reader)[_-]reviews?|discussion|responses?)(?:$|\s)", re.IGNORECASE)


@dataclass
class Block:
    """Text between two block boundaries."""

    parts: list[str] = field(default_factory=list)
    linked: int = 0
    tag: str = ""
    in_article: bool = False
    beside: bool = False
    doubted: bool = False


class _Blocks(HTMLParser):
    """Cuts a page into blocks, remembering what encloses each."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.blocks = [Block()]
        self.open: list[tuple[str, bool, bool, bool]] = []
        self.depth: Counter[str] = Counter()
        self.beside = self.apart = self.doubted = self.article = self.articles = self.link = 0

    def _cut(self, tag=""):
        if self.blocks[-1].parts:
            self.blocks.append(Block())
        block = self.blocks[-1]
        block.tag, block.in_article = tag, self.article > 0
        block.beside, block.doubted = self.beside > 0, self.doubted > 0

    def handle_starttag(self, tag, attrs):
        if tag in _VOID:
            if tag in _BLOCK:
                self._cut()
            return
        if tag == "a":
            # Without a target it is a place that links lead to.
            self.link = any(k == "href" for k, _ in attrs)
            return
        if tag not in _BLOCK and not attrs:
            return
        named = " ".join(v for k, v in attrs if k in ("class", "id", "role") and v)
        hidden = any(k == "hidden" or k == "aria-hidden" and v == "true" for k, v in attrs)
        classes, role = (" ".join(v for k, v in attrs if k == name and v) for name in ("class", "role"))
        comments = tag not in ("html", "body", "main") and bool(_COMMENTS.search(classes))
        telling = tag not in ("html", "body", "article", "main") and bool(named) and bool(_BESIDE.search(named))
        doubted = False
        if telling and (tag in _HEADINGS or tag == "section" or "section" in named.split()):
            # Ids of headings and sections often say what the text is about; so may classes inside an article.
            styled = bool(_BESIDE.search(classes))
            telling = bool(_APART.search(named) or _BESIDE.search(role)) or styled and not self.article
            doubted = styled and not telling
        telling |= comments
        beside = tag in _SILENT or hidden or tag == "header" and not self.article or telling
        if tag not in _BLOCK and not beside:
            return
        if self.open and self.open[-1][0] in _LOOSE and (self.open[-1][0] == "p" or self.open[-1][0] == tag):
            self._close(self.open[-1][0])
        if tag in ("article", "main") and not self.article and not self.apart:
            # What was left open before the article doesn't enclose it.
            self.open, self.depth, self.beside, self.doubted = [], Counter(), 0, 0
            self.articles += 1
        if tag in _LOOSE and not beside:
            self._cut(tag)
            return
        apart = tag == "aside" or comments or beside and bool(_APART.search(named))
        self.open.append((tag, beside, apart, doubted))
        self.depth[tag] += 1
        self.beside += beside
        self.apart += apart
        self.doubted += doubted
        self.article += tag in ("article", "main")
        self._cut(tag)

    def handle_endtag(self, tag):
        if tag == "a":
            self.link = 0
            return
        if self.depth[tag]:
            self._close(tag)
        if tag in _BLOCK or self.blocks[-1].beside != (self.beside > 0):
            self._cut()

    def _close(self, tag):
        closed = None
        while closed != tag:
            closed, beside, apart, doubted = self.open.pop()
            self.depth[closed] -= 1
            self.beside -= beside
            self.apart -= apart
            self.doubted -= doubted
            self.article -= closed in ("article", "main")

    def handle_data(self, data):
        block = self.blocks[-1]
        block.parts.append(data)
        if self.link:
            block.linked += len(data.strip())


def _stop_density(text: str) -> float:
    words = text.lower().split()
    return sum(w in STOP_WORDS for w in words) / max(len(words), 1)


def _first_pass(block: Block, text: str, known: bool) -> bool | None:
    """Whether a block is main text; None if it is too short or too plain to tell.

    Inside an article, linked headings and sentences around a long link are
    left to their neighbours.  So are long texts without stop words, such as
    listings and other languages, unless they also have links, as adverts do.
    On a page whose language isn't ``known``, length and links decide alone.
    """
    if block.beside:
        return False
    density = block.linked / len(text)
    if density > 0.33:
        return None if block.in_article and (density < 0.9 or block.tag in _HEADINGS) else False
    if not known:
        # Scripts without spaces say more in fewer characters.
        enough = 70 if text.count(" ") * 15 > len(text) else 35
        return None if len(text) < enough else True if density < 0.1 else None
    if len(text) < 70 or text.count(" ") < 9:
        return None if block.in_article or not density else False
    stop_density = _stop_density(text)
    if stop_density >= 0.2:
        return True
    if stop_density >= 0.08 or len(text) < 200:
        return None
    return None if block.in_article and density < 0.1 else False


def _second_pass(labels: list[bool | None], in_article: bool) -> list[bool]:
    """The labels, with undecided blocks judged by the nearest decided ones.

    An article loses an undecided block only between two that are no main
    text.  Elsewhere the nearer label counts, and at a tie both must agree.
    """
    decided, after, out = [i for i, label in enumerate(labels) if label is not None], 0, []
    for i, label in enumerate(labels):
        while after < len(decided) and decided[after] < i:
            after += 1
        if label is None:
            near = decided[max(after - 1, 0):after + 1]
            if in_article:
                label = len(near) < 2 or any(labels[j] for j in near)
            else:
                least = min((abs(i - j) for j in near), default=0)
                label = bool(near) and all(labels[j] for j in near if abs(i - j) == least)
        out.append(label)
    return out


def main_text(html: str | None) -> str:
    """The main text of one page, its blocks joined by single spaces.

    The first pass decides on each block by what encloses it, its length,
    and the share of its text that is stop words or links.  Blocks too short
    or too plain to tell then take the label of the nearest decided block in
    page order.  An article the page marks is one more hint: its blocks are
    judged less strictly, and only by their neighbours inside it.  Text
    outside is main text only where the first pass finds some there.  If it
    does, several articles without any are teasers and left out.
    """
    if not html:
        return ""
    parser = _Blocks()
    parser.feed(html)
    parser.close()
    found = [(b, t) for b in parser.blocks if (t := " ".join("".join(b.parts).split()))]
    # A part with a doubtful name is main text only where the first pass is certain.
    # Pages with hardly any stop word are in a language that has none listed.
    known = _stop_density(" ".join(t for b, t in found if not b.beside)) >= 0.02
    first = [bool(label) if b.doubted else label for b, t in found for label in [_first_pass(b, t, known)]]
    certain = {b.in_article for (b, _), label in zip(found, first) if label}
    teasers, kept = parser.articles > 1 and certain == {False}, []
    for in_article in (True, False):
        at = [i for i, (b, _) in enumerate(found) if b.in_article == in_article]
        if in_article in certain or in_article and not teasers:
            kept += [i for i, label in zip(at, _second_pass([first[i] for i in at], in_article)) if label]
    return " ".join(found[i][1] for i in sorted(kept))


def main_text_column(html: Column) -> Column:
    """:func:`main_text` of a column; null and empty pages give an empty string."""

    @F.pandas_udf("string")
    def texts(pages: pd.Series) -> pd.Series:
        return pages.map(main_text)

    return texts(html)
