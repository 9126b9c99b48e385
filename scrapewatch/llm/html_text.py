"""Main text of web pages by equivalence-class template deduction.

Pages of one host share a template. Structural tags with the same occurrence vector over
the pages form a class; a class is valid when its tags come in one order on every page.
The tags of the template's skeleton separate its slots. A text that most pages carry in
one slot is the template's, on pages with and without an article element; what differs by
page is the main text. Names of tags and classes then take out menus, notices and other
furniture whose text differs by page, and what lies around an article that holds the most text.
"""

from __future__ import annotations

import html as entities
import re
from collections import Counter, defaultdict
from collections.abc import Set
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scrapewatch.session import new_run_dir

#: Pages of a host whose template is deduced together.
GROUP_PAGES = 64
#: Distinct pages that a template is deduced from at least, and the share of them that must carry its tags and texts.
LEAST_PAGES = 3
MOST = 0.8
#: Fewer pages than this that share more text than they have of their own are copies of one page.
SURE_PAGES = 8

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|textarea|title)(?=[\s/>])[^>]*>.*?(?:</\1\s*>|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][\w:-]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)(?:>|\Z)",
    re.S | re.I,
)
_ROLE = re.compile(r"(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_FURNITURE = frozenset("nav header footer aside form head select button menu dialog noscript template iframe svg canvas object".split())
_FURNITURE_ROLES = re.compile(
    r"(?i)(?:^|[\s_-])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|consent|cookies?|disclaimer|footer|header|menu|nav\w*|newsletter|notices?|popup|promo\w*|related|replies|share|sharing|sidebar|social|sponsor\w*|subscribe|widget)(?:$|[\s_-])"
)
_BLOCKS = frozenset("address article blockquote body dd details div dl dt fieldset figcaption figure h1 h2 h3 h4 h5 h6 hr html li main ol p pre section summary table tbody td tfoot th thead tr ul".split())
#: Elements that group paragraphs.
_CONTAINERS = frozenset("article blockquote body details div dl fieldset figure main ol section table td th ul".split())
_CELLS = frozenset("caption td th".split())
_TABLE = frozenset("caption table tbody td tfoot th thead tr".split())
_TABLE_LIMITS = frozenset({"table"})
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_LIST_LIMITS = _CONTAINERS - {"div"} | {"menu"}
#: Open elements that a start tag ends, and the elements around which it doesn't look further.
_CLOSES = {
    "p": (frozenset({"p"}), _CONTAINERS | {"button", "object", "template"}),
    "li": (frozenset({"li"}), _LIST_LIMITS),
    **dict.fromkeys(("dd", "dt"), (frozenset({"dd", "dt"}), _LIST_LIMITS)),
    **dict.fromkeys(_HEADINGS, (_HEADINGS, _CONTAINERS)),
    **dict.fromkeys(("td", "th"), (frozenset({"td", "th"}), frozenset({"table", "tr"}))),
    "tr": (frozenset({"tr"}), frozenset({"table"})),
    **dict.fromkeys(("tbody", "tfoot", "thead"), (frozenset({"caption", "tbody", "tfoot", "thead"}), frozenset({"table"}))),
}
_VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())


class Element(NamedTuple):
    """An open element; the container is the place of the innermost element that groups paragraphs."""

    name: str
    furniture: bool
    article: bool
    container: int
    heading: bool = False


class Text(NamedTuple):
    tags_before: int
    text: str
    furniture: bool
    article: bool
    container: int
    heading: bool


class Block(NamedTuple):
    slot: str
    text: str
    article: bool
    container: int
    heading: bool = False


class Page:
    """Tags and texts of one page; each text knows the tags before it and the elements around it."""

    def __init__(self, html: str):
        self.tags: list[str] = []
        self.texts: list[Text] = []
        self._open = [Element("", False, False, 0)]
        at = 0
        for found in _TOKEN.finditer(html):
            if found.start() > at:
                self._text(html[at : found.start()])
            at = found.end()
            if found[3] is None:
                continue
            name = found[3].lower()
            named = [(attribute.lower(), a or b or c) for attribute, a, b, c in _ROLE.findall(found[4])] if found[4] else []
            role = " ".join(value for _, value in named)
            self.tags.append(f"{found[2]}{name} {role}".strip())
            if found[2]:
                self._end(name)
            elif name not in _VOID:
                # The id of a heading is a link's target, made from its words.
                self._start(name, " ".join(v for a, v in named if a != "id") if name in _HEADINGS else role)
            elif name == "hr":
                self._close(_CLOSES["p"])
        if at < len(html):
            self._text(html[at:])

    def _text(self, text: str) -> None:
        if self._open[-1].name == "head" and text.strip():
            self._open.pop()
        around = self._open[-1]
        self.texts.append(Text(len(self.tags), text, around.furniture, around.article, around.container, around.heading))

    def _start(self, name: str, role: str) -> None:
        if self._open[-1].name == "head" and name not in ("noscript", "template"):
            self._open.pop()
        if name in _BLOCKS or name in _FURNITURE:
            self._close(_CLOSES["p"])
        if name in _CLOSES and name != "p":
            self._close(_CLOSES[name])
        around = self._open[-1]
        furniture = around.furniture or name in _FURNITURE or bool(role and name not in ("html", "body", "article", "main") and _FURNITURE_ROLES.search(role))
        container = len(self.tags) if name in _CONTAINERS else around.container
        self._open.append(Element(name, furniture, around.article or name in ("article", "main"), container, name in _HEADINGS or around.heading and name not in _BLOCKS))

    def _close(self, rule: tuple[Set[str], Set[str]]) -> None:
        """End the open element that a start tag closes without an end tag, if there is one."""
        names, limits = rule
        for k in range(len(self._open) - 1, 0, -1):
            if self._open[k].name in names:
                del self._open[k:]
                return
            if self._open[k].name in limits:
                return

    def _end(self, name: str) -> None:
        """End an element with all that is open in it; text after the body's end still belongs to the body."""
        if name in ("html", "body"):
            return
        limits = _TABLE_LIMITS if name in _TABLE else _CELLS if name in _BLOCKS or name in _FURNITURE else _CONTAINERS
        self._close(({name}, limits))


def skeleton(pages: list[Page]) -> set[str]:
    """Tags of the template: the valid equivalence classes of structural tags that occur once on most pages."""
    vectors: dict[str, list[int]] = defaultdict(lambda: [0] * len(pages))
    for number, page in enumerate(pages):
        for tag, times in Counter(page.tags).items():
            if _name(tag) in _CONTAINERS or _name(tag) in _FURNITURE:
                vectors[tag][number] = times
    classes: dict[tuple[int, ...], set[str]] = defaultdict(set)
    for tag, vector in vectors.items():
        classes[tuple(vector)].add(tag)
    out: set[str] = set()
    for vector, tags in classes.items():
        if max(vector) == 1 and sum(vector) >= MOST * len(pages):
            orders = {tuple(t for t in page.tags if t in tags) for page, times in zip(pages, vector, strict=True) if times}
            # Where pages disagree on the order, only what keeps its place is the template's.
            first = min(orders)
            out |= tags if len(orders) == 1 else {t for k, t in enumerate(first) if all(o[k] == t for o in orders)}
    return out


def _name(tag: str) -> str:
    return tag.lstrip("/").split(" ")[0]


def _clean(text: str) -> str:
    return " ".join(entities.unescape(text).split())


def _blocks(page: Page, template: set[str]) -> list[Block]:
    """The blocks of text outside the page's furniture; a slot is named by the template's tag before it."""
    blocks, last, slot = [Block("", "", False, 0)], 0, ""
    for before, text, furniture, article, container, heading in page.texts:
        between = page.tags[last:before]
        last = before
        slot = next((tag for tag in reversed(between) if tag in template), slot)
        if any(_name(tag) in _BLOCKS for tag in between):
            blocks.append(Block(slot, "", article, container, heading))
        elif "br" in between:
            text = f" {text}"
        if not furniture:
            blocks[-1] = blocks[-1]._replace(text=blocks[-1].text + text)
    return [block._replace(text=clean) for block in blocks if (clean := _clean(block.text))]


def template_texts(pages: list[list[Block]]) -> set[tuple[str, str]]:
    """(slot, text) of what most pages carry in the same slot."""
    if len(pages) < LEAST_PAGES:
        return set()
    seen = Counter(key for blocks in pages for key in {(b.slot, b.text) for b in blocks})
    shared = {key for key, times in seen.items() if times >= MOST * len(pages)}
    if len(pages) < SURE_PAGES:
        size = Counter()
        for b in (b for blocks in pages for b in blocks):
            size[(b.slot, b.text) in shared] += len(b.text)
        if size[True] > size[False]:
            return set()
    return shared


def _own(blocks: list[Block], shared: set[tuple[str, str]]) -> list[Block]:
    """Blocks without the template's; a shared sentence between a page's own paragraphs is part of its text.

    So are headings of an article right before its own text, however many pages have the same.
    """
    own = [k for k, b in enumerate(blocks) if (b.slot, b.text) not in shared]
    last = {blocks[k].container: k for k in own}
    first = {blocks[k].container: k for k in reversed(own)}
    for container, k in first.items():
        while k and blocks[k - 1].heading and blocks[k - 1].article and blocks[k - 1].container == container:
            k -= 1
        first[container] = k
    return [b for k, b in enumerate(blocks) if b.container in first and first[b.container] <= k <= last[b.container]]


def main_texts(htmls: list[str]) -> list[str]:
    """The main text of each page, from pages that share a host."""
    distinct = {h: Page(h) for h in dict.fromkeys(htmls) if h.strip()}
    template = skeleton(list(distinct.values()))
    blocks = {h: _blocks(page, template) for h, page in distinct.items()}
    shared = template_texts([found for found in blocks.values() if found])
    own = {h: _own(found, shared) for h, found in blocks.items()}
    size = Counter()
    for b in (b for found in own.values() for b in found):
        size[b.article] += len(b.text)
    if size[True] >= size[False]:
        own = {h: [b for b in found if b.article] or found for h, found in own.items()}
    return ["\n".join(b.text for b in own.get(h, ())) for h in htmls]


def page_texts(pages: DataFrame, host, group_pages: int = GROUP_PAGES) -> DataFrame:
    """page_id, url, text and n_chars of every page; ``host`` is the column expression of a url's host.

    A host's pages are dealt to groups of about ``group_pages``, so a host with very many
    pages is spread over many tasks. Null and empty pages have an empty text, repeated
    rows stay, and a host with few pages is read by its tags' roles alone.
    """

    def run(group: pd.DataFrame) -> pd.DataFrame:
        texts = main_texts(group["html"].fillna("").tolist())
        return pd.DataFrame({"page_id": group["page_id"], "url": group["url"], "text": texts, "n_chars": [len(t) for t in texts]})

    spark = pages.sparkSession
    named = pages.select(F.col("page_id").cast("long"), "url", "html", F.coalesce(host, F.lit("")).alias("host"))
    # Stored, so that Spark knows the size of this table before it chooses the join.
    large = new_run_dir(spark, "large-hosts")
    named.groupBy("host").agg(F.ceil(F.count("*") / group_pages).alias("groups")).where("groups > 1").write.parquet(large)
    number = F.pmod(F.xxhash64("page_id"), F.coalesce("groups", F.lit(1)))
    # One column, since rows already dealt by host would otherwise stay together.
    dealt = named.join(spark.read.parquet(large), "host", "left").withColumn("group", F.concat_ws(" ", number, "host"))
    return dealt.select("page_id", "url", "html", "group").groupBy("group").applyInPandas(run, "page_id long, url string, text string, n_chars long")
