"""Main text of web pages by the text-to-tag ratio of their lines.

The standard library's parser streams events; each block of a page becomes a
line with its text and number of tags. Ratios are smoothed with a Gaussian, and
the lines above a threshold from the page's own ratios are content. They settle
which regions of the page hold the article; a region's short lines stay with it,
and so do the regions, however short, that lie in the same parent.

Defined cases: a null or empty page has the empty text; broken markup is read as
far as it goes; other columns pass through; repeated rows get equal results.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

#: Elements whose text begins and ends a line.
BLOCKS = frozenset("address article aside blockquote body caption dd details div dl dt fieldset figcaption figure footer form "
                   "h1 h2 h3 h4 h5 h6 head header hr html legend li main nav ol p pre section summary table tbody td tfoot th "
                   "thead title tr ul".split())
#: Elements that never hold the article's text.
SKIPPED = frozenset("script style template noscript head title svg iframe object select button textarea nav footer aside "
                    "dialog menu".split())
#: Elements whose start ends an open one of the same kind, and elements without an end.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that a page's head may hold; any other begins the body, also where the head's end is left out.
HEAD = frozenset("base link meta noscript script style template title".split())
#: Words that name what lies around an article, in an element's class, id or role.
BOILERPLATE = frozenset("ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments complementary "
                        "consent contentinfo cookie cookies disqus footer gdpr header menu modal nav navbar navigation newsletter "
                        "notice notices pager pagination popup promo promoted recommended related replies share sharing sidebar "
                        "social sponsor sponsored subscribe teaser toolbar widget".split())
#: Words that may follow these in a name, as in "ad-slot" or "share-buttons".
PARTS = frozenset("area bar block body box button buttons container content form icons inner item items left link links list outer "
                  "overlay panel posts right section slot stories text thread title top unit wrap wrapper".split())
#: Words by which a name speaks of the page around, as in "with-sidebar" or "no-comments".
ABOUT = frozenset("has hide no with without".split())
ARTICLES = frozenset(("article", "main"))
SIGMA = 1.5
#: Characters for each tag that a short region beside an article has at least if it holds sentences, not labels.
BESIDE = 10


def is_boilerplate(name: str) -> bool:
    """Whether a class, id or role names something around the article: "footer", "site-footer", "ad-slot", not "social-policy"."""
    words = [w for w in re.split(r"[^a-z]+", name.lower()) if w]
    while len(words) > 1 and words[-1] in PARTS:
        words.pop()
    return bool(words) and words[-1] in BOILERPLATE and words[0] not in ABOUT


class Lines(HTMLParser):
    """Lines of a page outside its boilerplate: text, number of tags, and the region each lies in."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.lines: list[tuple[str, int, int]] = []
        self.forms: list[int] = []  # of each line: the outermost form around it, or 0
        self.form, self.n_forms = 0, 0
        self.open: list[tuple[str, bool, int]] = []  # element, whether it is skipped, its region
        self.text: list[str] = []
        self.tags = 0
        self.parents = [0]  # of each region; 0 is the page itself
        self.articles: set[int] = set()

    def end_line(self) -> None:
        if text := " ".join("".join(self.text).split()):
            self.lines.append((text, self.tags, self.open[-1][2] if self.open else 0))
            self.forms.append(self.form)
        self.text, self.tags = [], 0

    def end_unclosed(self, tag: str) -> None:
        """End what a new block ends by itself: a paragraph, an item before the next one, and the head."""
        if self.open and tag not in HEAD and (head := [i for i, x in enumerate(self.open) if x[0] == "head"]):
            del self.open[head[0]:]
        for i in range(len(self.open) - 1, -1, -1):
            if self.open[i][0] == "p" or self.open[i][0] == tag and tag in ("li", "dt", "dd"):
                del self.open[i:]
            elif self.open[i][0] in BLOCKS:
                break

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.tags += 1
        if tag in VOID:
            self.text.append(" " if tag in ("br", "hr", "img") else "")
            return
        if tag in BLOCKS or tag == "body":
            self.end_line()
            self.end_unclosed(tag)
        if tag == "form" and not self.form:
            self.n_forms += 1
            self.form = self.n_forms
        _, skipped, region = self.open[-1] if self.open else ("", False, 0)
        if not skipped:
            names = [name for k, v in attrs if k in ("class", "id", "role") for name in (v or "").split()]
            inside = any(x[0] in ARTICLES for x in self.open)
            skipped = tag in SKIPPED or (tag == "header" and not inside) or (
                tag not in ("html", "body", "main") and any(map(is_boilerplate, names))) or ("hidden", None) in attrs
            if tag in ARTICLES and not inside or not inside and tag in ("div", "section", "td"):
                self.parents.append(region)
                region = len(self.parents) - 1
                if tag in ARTICLES:
                    self.articles.add(region)
        if tag in BLOCKS or skipped:
            self.open.append((tag, skipped, region))

    def handle_endtag(self, tag: str) -> None:
        self.tags += 1
        if tag in BLOCKS:
            self.end_line()
        if tag == "form":
            self.form = 0
        for i in range(len(self.open) - 1, -1, -1):
            if self.open[i][0] == tag:
                del self.open[i:]
                break

    def handle_data(self, data: str) -> None:
        if not (self.open and self.open[-1][1]):
            self.text.append(data)


def smoothed(ratios: np.ndarray) -> np.ndarray:
    reach = np.arange(-3, 4)
    weights = np.exp(-(reach / SIGMA) ** 2 / 2)
    return np.convolve(np.pad(ratios, 3, "edge"), weights / weights.sum(), "valid")


def main_text(html: str | None) -> str:
    """The article's text: its blocks in page order, joined by one space."""
    parser = Lines()
    parser.feed(html or "")
    parser.close()
    parser.end_line()
    # Some pages lie in one form as a whole; any other form is no part of the article.
    size = Counter({0: 0})
    for (text, _, _), form in zip(parser.lines, parser.forms):
        size[form] += len(text)
    lines = [line for line, form in zip(parser.lines, parser.forms) if not form or 2 * size[form] > size.total()]
    if not lines:
        return ""
    ratios = np.array([len(text) / max(tags, 1) for text, tags, _ in lines])
    level = smoothed(ratios)
    content = level >= min(level.std(), level.max())
    weight: Counter[int] = Counter()
    tags: Counter[int] = Counter()
    for (text, n, region), is_content in zip(lines, content):
        weight[region] += len(text) * bool(is_content)
        tags[region] += n
    most = max(weight.values())
    if any(weight[region] == most for region in parser.articles):
        # The page marks its article itself; sentences beside it, as an introduction, belong to it.
        around = {parser.parents[region] for region in parser.articles}
        kept = parser.articles | {region for region in weight if weight[region] >= 0.1 * most or (
            (region in around or parser.parents[region] in around) and weight[region] >= BESIDE * tags[region])}
    else:
        shared = {parser.parents[region] for region in weight if weight[region]}
        kept = {0} & shared
        for region, parent in enumerate(parser.parents):  # parents come before the regions in them
            if region in shared or parent in kept:
                kept.add(region)
    return " ".join(text for text, _, region in lines if region in kept)


def extracted(pages: DataFrame, column: str = "html") -> DataFrame:
    """The pages with the column ``text`` added; a column of that name is replaced."""
    @F.pandas_udf("string")
    def main(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield batch.map(main_text, na_action=None).astype(object)
    return pages.withColumn("text", main(F.coalesce(column, F.lit(""))))
