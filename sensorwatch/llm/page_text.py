"""Main text of web pages by the container path that a host's pages agree on.

Every page scores its containers by the text directly in their blocks, and
widens the best one to the whole article around it.  Each page votes for the
path (tags with classes, numbers generalised) of that.  The paths with many
votes are those of the host's page templates, and each page is read at the one
that holds its article.
"""

import re
from collections.abc import Callable, Iterator
from functools import lru_cache
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorwatch.llm.storage import stored

#: Elements that hold other blocks and can be a page's main container.
CONTAINERS = {"body", "main", "article", "section", "div", "td"}
#: Elements that end the text block before them and begin another.
BLOCKS = CONTAINERS | {
    "address", "blockquote", "br", "caption", "center", "dd", "details", "dl", "dt", "fieldset", "figcaption", "figure", "h1", "h2", "h3", "h4", "h5", "h6",
    "header", "hr", "li", "ol", "p", "pre", "summary", "table", "tbody", "tfoot", "th", "thead", "tr", "ul", "html",
}
#: Elements whose content is never part of the article.
DROPPED = {
    "aside", "audio", "button", "canvas", "datalist", "dialog", "footer", "head", "iframe", "map", "menu", "nav", "noscript", "object", "script", "select",
    "style", "svg", "template", "textarea", "title", "video",
}
#: Elements with one of these as a class, id or role are dropped too, unless they hold the article.
DROPPED_NAMES = {
    "ad", "ads", "advert", "adverts", "advertisement", "adsense", "banner", "breadcrumb", "breadcrumbs", "comment", "comments", "complementary", "consent",
    "contentinfo", "cookie", "cookies", "disclaimer", "disqus", "footer", "gdpr", "login", "masthead", "menu", "modal", "nav", "navbar", "navigation", "newsletter",
    "notice", "notification", "pagination", "pager", "popup", "promo", "promotion", "recommended", "related", "replies", "respond", "search", "share", "sharing", "sidebar",
    "signup", "social", "sponsor", "sponsored", "subscribe", "toolbar", "widget",
}
#: Of these, the ones whose text may well be longer than the article.
LONG_NAMES = {"comment", "comments", "consent", "cookie", "cookies", "disclaimer", "disqus", "gdpr", "replies", "respond"}
#: Words that leave a name's meaning as it is: comments-area, share-buttons.
FILLERS = {"area", "bar", "block", "box", "buttons", "container", "icons", "links", "list", "posts", "section", "site", "slot", "thread", "unit", "wrap", "wrapper"}
#: Elements judged by their id too; those of headings, paragraphs and terms are made from their text.
JUDGED_BY_ID = CONTAINERS | {"ol", "table", "ul"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
#: Elements that end at the next one of the group or at their parent's end.
ENDS_BEFORE = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
_STOPS = {"li": {"ul", "ol", "menu"}, "dt": {"dl"}, "dd": {"dl"}, "tr": {"table"}, "td": {"table", "tr"}, "th": {"table", "tr"}, "option": {"select"}}
#: A path names the innermost containers only.
PATH_LENGTH = 4
#: A path with this part of a host's votes, and no fewer than two, is that of a page template.
TEMPLATE_SHARE = 0.1
#: A page whose article is at no template's path is read at the first one if it has this part of the article's length there.
LEAST_TEXT = 0.25


@lru_cache(1 << 12)
def dropped_names(classes: str, name: str) -> frozenset[str]:
    """The words in DROPPED_NAMES that a class or the id ``name`` consists of."""
    found = set()
    for token in classes.lower().split():
        words = set(re.findall("[a-z]+", token))
        if words <= DROPPED_NAMES | FILLERS:
            found |= words & DROPPED_NAMES
    words = set(re.findall("[a-z]+", name.lower()))
    return frozenset(found | words if words <= DROPPED_NAMES else found)


class PageReader(HTMLParser):
    """Containers and text blocks of a page, menus and the like left out.

    ``containers`` has each one's parent and path, the page itself first;
    ``blocks`` has the container and the text of each block, and whether most
    of it is linked.
    """

    def __init__(self, html: str) -> None:
        super().__init__()
        self.containers: list[tuple[int, str]] = [(-1, "")]
        self.blocks: list[tuple[int, str, bool]] = []
        self.open: list[tuple[str, bool, int, int]] = []  # tag, dropped, container, named element
        # elements to drop by name: the one around, long by nature, inside an article
        self.named: list[tuple[int, bool, bool]] = []
        self.named_of_block: list[int] = []
        self.with_article: set[int] = set()
        self.has_article = False
        self.counts: dict[str, int] = {}
        self.text: list[str] = []
        self.linked = 0
        self.feed(html)
        self.close()
        self._end_block()
        if self.named:
            self._drop_named()

    def _place(self) -> tuple[bool, int, int]:
        return self.open[-1][1:] if self.open else (False, 0, -1)

    def _end_block(self) -> None:
        text = " ".join("".join(self.text).split())
        if text:
            _, container, named = self._place()
            self.blocks.append((container, text, 2 * self.linked > len(text)))
            self.named_of_block.append(named)
        self.text, self.linked = [], 0

    def _drop_named(self) -> None:
        """Leave out what is in named elements, but for those that hold the article.

        These have a main element or the page's first article in them, or most
        of the unlinked text.  Comments and the like may be longer than the
        article, so they stay only if there is no other text.
        """
        held = [0] * len(self.named)
        total = 0
        for (_, text, linked), named in zip(self.blocks, self.named_of_block):
            if not linked:
                total += len(text)
                if named >= 0:
                    held[named] += len(text)
        other = total
        for i in range(len(held) - 1, -1, -1):
            around, long, _ = self.named[i]
            if long and i not in self.with_article and held[i] < total:
                other -= held[i]
            elif around >= 0:
                held[around] += held[i]
        dropped: list[bool] = []
        for i, (around, long, inside) in enumerate(self.named):
            most = held[i] == total > 0 if long else 2 * held[i] > other and (inside or not self.has_article)
            dropped.append(around >= 0 and dropped[around] or not (most or i in self.with_article))
        self.blocks = [block for block, named in zip(self.blocks, self.named_of_block) if named < 0 or not dropped[named]]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCKS:
            self._end_block()
            if self.counts.get("p"):
                self._close("p", CONTAINERS)
        if tag in ENDS_BEFORE:
            for other in ENDS_BEFORE[tag]:
                self._close(other, _STOPS[tag])
        if tag in VOID:
            return
        dropped, container, named = self._place()
        given = {name: value or "" for name, value in attrs}
        if not dropped and self._is_dropped(tag, given):
            self._end_block()
            dropped = True
        elif not dropped and (names := self._names(tag, given)):
            self._end_block()
            inside = bool(self.counts.get("article") or self.counts.get("main"))
            self.named.append((named, not names.isdisjoint(LONG_NAMES), inside))
            named = len(self.named) - 1
        if not dropped and tag in ("article", "main"):
            self._mark_article(tag, given, named)
        if not dropped and tag in CONTAINERS:
            names = sorted(set(re.sub(r"[0-9]+", "#", given.get("class", "")).split()))
            path = [*self.containers[container][1].split("/")[1 - PATH_LENGTH :], ".".join([tag, *names])]
            self.containers.append((container, "/".join(filter(None, path))))
            container = len(self.containers) - 1
        self.open.append((tag, dropped, container, named))
        self.counts[tag] = self.counts.get(tag, 0) + 1

    def _is_dropped(self, tag: str, given: dict[str, str]) -> bool:
        if tag in DROPPED or "hidden" in given or given.get("aria-hidden") == "true":
            return True
        if tag == "header":  # a page's, not an article's
            return not (self.counts.get("article") or self.counts.get("main"))
        return bool(re.search(r"display\s*:\s*none", given.get("style", "")))

    def _names(self, tag: str, given: dict[str, str]) -> frozenset[str]:
        """The names by which an element is dropped unless it holds the article."""
        if tag == "form":  # some sites put the whole page in one
            return frozenset([tag])
        if not given or tag in ("html", "body", "article", "main"):
            return frozenset()
        return dropped_names(f"{given.get('class', '')} {given.get('role', '')}", given.get("id", "") if tag in JUDGED_BY_ID else "")

    def _mark_article(self, tag: str, given: dict[str, str], named: int) -> None:
        """Keep the named elements around a main element or the first article that is no comment."""
        if tag == "main" or not self.has_article and "comment" not in f"{given.get('class')} {given.get('id')}".lower():
            self.has_article = True
            while named >= 0:
                self.with_article.add(named)
                named = self.named[named][0]

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCKS or self.counts.get(tag) and tag in DROPPED:
            self._end_block()
        self._close(tag, set())

    def _close(self, tag: str, stops: set[str]) -> None:
        """End the innermost open ``tag`` and all in it, unless a stop lies in between."""
        if not self.counts.get(tag):
            return
        at = len(self.open) - 1
        while self.open[at][0] != tag:
            if self.open[at][0] in stops:
                return
            at -= 1
        if self.open[at][1] or self.open[at][3] != (self.open[at - 1][3] if at else -1):
            self._end_block()
        for name, *_ in self.open[at:]:
            self.counts[name] -= 1
        del self.open[at:]

    def handle_data(self, data: str) -> None:
        if not self._place()[0]:
            self.text.append(data)
            if self.counts.get("a"):
                self.linked += len(data)

    def best_path(self) -> str:
        """Path of the page's own article."""
        return self.containers[self._best()][1]

    def _best(self) -> int:
        """The article around the container with the most text near it."""
        scores = [0.0] * len(self.containers)
        for container, text, linked in self.blocks:
            score = 0.0 if linked else float(len(text))
            while container >= 0 and score >= 1:
                scores[container] += score
                container, score = self.containers[container][0], score / 2
        return self._article_around(max(range(len(scores)), key=scores.__getitem__))

    def _article_around(self, best: int) -> int:
        """The article or main element around a container, or else the outermost one that adds only unlinked text."""
        around = [best]
        while (parent := self.containers[around[-1]][0]) >= 0:
            around.append(parent)
        tags = [self.containers[c][1].rpartition("/")[2].partition(".")[0] for c in around]
        for tag in ("article", "main"):
            if tag in tags:
                return around[tags.index(tag)]
        own = [0] * len(self.containers)
        texts, links = own[:], own[:]
        for container, _, linked in self.blocks:
            own[container] += 1
            while container >= 0:
                texts[container] += 1
                links[container] += linked
                container = self.containers[container][0]
        for container, tag in zip(around[1:], tags[1:]):
            # the page's body has more than the article in it, unless they share its text
            if links[container] > links[best] or tag in ("", "body") and not own[container]:
                break
            if texts[container] > texts[best]:
                best = container
        return best

    def _inside(self, chosen: Callable[[int, str], bool]) -> list[bool]:
        """Whether each container is a chosen one or inside one."""
        inside = []
        for i, (parent, path) in enumerate(self.containers):
            inside.append(chosen(i, path) or (parent >= 0 and inside[parent]))
        return inside

    def text_at(self, path: str) -> str:
        """The blocks inside containers of that path, joined by spaces."""
        inside = self._inside(lambda _, own: own == path)
        return " ".join(text for container, text, _ in self.blocks if inside[container])

    def article(self, paths: list[str]) -> str:
        """The page's article, given its host's template paths, the most common one first."""
        best = self._best()
        own_path = self.containers[best][1]
        in_article = self._inside(lambda i, _: i == best)
        article = [(container, len(text)) for container, text, _ in self.blocks if in_article[container]]
        length = sum(n for _, n in article)
        for path in paths:
            inside = self._inside(lambda _, own: own == path)
            if 2 * sum(n for container, n in article if inside[container]) > length:
                return self.text_at(path)
        if paths and own_path.rpartition("/")[2].partition(".")[0] not in ("article", "main"):
            text = self.text_at(paths[0])
            if text and len(text) >= LEAST_TEXT * length:
                return text
        return self.text_at(own_path)


def host_of(url: str) -> Column:
    """Host of an address in lower case; empty if it has none."""
    return F.lower(F.coalesce(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1), F.lit("")))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Each page's article: ``page_id``, ``url`` and ``text``.

    Menus, page headers, footers, sidebars, notices, adverts, forms, scripts,
    styles, hidden elements and readers' comments are left out.  Character
    references are decoded, white space inside a block becomes one space, and
    blocks are joined by one space.  A NULL or empty page has an empty text; a
    page whose article is at no common path of its host is read at its own.
    Pages without a host count as one host's.  Repeated rows stay; other columns are not read.
    """
    pages = pages.select("page_id", "url", "html").withColumn("host", host_of("url"))

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            paths = [PageReader(html).best_path() if html else None for html in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(paths, pa.string())], ["host", "path"])

    votes = pages.select("host", "html").mapInArrow(vote, "host string, path string").where("path IS NOT NULL")
    counted = stored(votes.groupBy("host", "path").agg(F.count("*").alias("votes")), "page-votes")
    hosts = counted.groupBy("host").agg(F.sum("votes").alias("pages"), F.max(F.struct("votes", "path"))["path"].alias("first"))
    # so few paths of a host have enough votes that they fit in one row
    enough = (F.col("path") == F.col("first")) | ((F.col("votes") >= 2) & (F.col("votes") >= TEMPLATE_SHARE * F.col("pages")))
    listed = counted.join(hosts, "host").where(enough).groupBy("host").agg(F.sort_array(F.collect_list(F.struct("votes", "path")), asc=False)["path"].alias("paths"))
    agreed = stored(listed, "page-paths")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [PageReader(html or "").article(paths or []) for html, paths in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist())]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string())], ["page_id", "url", "text"])

    with_paths = pages.join(agreed, "host", "left").select("page_id", "url", "html", "paths")
    return with_paths.mapInArrow(read, pages.select("page_id", "url", F.lit("").alias("text")).schema)
