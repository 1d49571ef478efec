"""Main text of web pages, told from templates by the pages of the same host.

The pages of a host are merged into one style tree. A node is an element by
its tag, names and place under its parent. Its content is all text under it,
its presentation the tags of its children; both are measured as entropies over
the host's distinct pages. Where a node says and looks much the same on page
after page, the whole branch is cut from the pages that repeat its text. Markup
adds to this: parts that are named navigation, adverts, forms and the like are
cut at once, since their text may change from page to page, ``article`` and
``main`` speak for the text in them and links against theirs.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from hashlib import blake2b
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabloom.llm.tables import broadcast_if_small, let, stored
from tabloom.llm.words import slices

#: Elements that never hold main text, elements that stand alone, and elements that don't end a block of text.
TEMPLATE_TAGS = set("head title nav header footer aside form script style noscript template iframe object svg canvas button select "
                    "textarea dialog menu audio video".split())
EMPTY_TAGS = set("area base br col embed hr img input link meta param source track wbr".split())
INLINE_TAGS = set("a abbr b bdi bdo big br cite code data del dfn em font i img input ins kbd label mark q s samp small span strong sub "
                  "sup time tt u var wbr".split())
#: Classes, ids and roles that mark template parts, and elements that hold the page or its content whatever they are called.
TEMPLATE_WORDS = set("ad ads advert adverts advertisement sponsored promo banner menu nav navbar navigation breadcrumb breadcrumbs footer "
                     "sidebar complementary contentinfo comment comments disqus cookie cookies consent notice newsletter subscribe signup "
                     "login share sharing social related popup modal search".split())
CONTENT_TAGS = {"html", "body", "main", "article"}
#: What such a word may be joined with in one name, as in ``ad-slot`` or ``site-footer``. ``no-sidebar`` and the like say nothing.
_BEFORE = "site page main top bottom left right user post article social google".split()
_BEHIND = "list slot box container wrapper wrap area section block unit bar banner widget links buttons form menu item left right top bottom".split()
_TEMPLATE_NAME = re.compile(rf"(({'|'.join(_BEFORE)})[-_])?({'|'.join(sorted(TEMPLATE_WORDS))})([-_]({'|'.join(_BEHIND)}))*")
#: Elements that a start tag of the same kind or another block closes.
LEFT_OPEN = {"p": None, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th"}, "th": {"td", "th"},
             "option": {"option"}}


#: How much a node's importance counts in an article, and where most of its text is links.
IN_ARTICLE, IN_LINKS = 2.0, 0.5
#: Text has to stand on so many distinct pages of a host to be template. A page that would lose more than this share of its
#: text is another version of a page, not one made from the same template.
MIN_PAGES, MOST = 4, 0.8
#: Weight that presentation leaves to content for each child of a node.
CONTENT_WEIGHT = 0.9
_PRIME, _BASE = (1 << 61) - 1, 0x9E3779B97F4A7C1


def _key(*parts: object) -> int:
    return int.from_bytes(blake2b("\0".join(map(str, parts)).encode("utf-8", "replace"), digest_size=8).digest(), "big", signed=True)


@dataclass
class _Element:
    """An open element; ``start`` and ``linked`` are the page's blocks and characters in links before it."""

    tag: str
    path: int = 0
    template: bool = False
    article: bool = False
    start: int = 0
    length: int = 0
    linked: int = 0
    children: list[str] = field(default_factory=list)
    places: Counter = field(default_factory=Counter)


class _Page(HTMLParser):
    """Collects the blocks of text outside named template parts, and a node for each element that has some.

    Of elements around the same blocks only the outermost is a node.
    """

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open = [_Element("")]
        self.blocks: list[str] = []
        self.sums = [0]  # hashes of the first 0, 1, ... blocks, from which that of any run follows
        self.nodes: list[tuple] = []
        self.text: list[str] = []
        self.linked = self.links = 0
        self.skipped, self.skipped_in = [], 0  # inline elements of which the outermost is a named template part
        self.all_length = self.all_linked = 0

    def end_block(self) -> None:
        text = " ".join("".join(self.text).split())
        if text and not self.open[-1].template:
            self.blocks.append(text)
            self.sums.append((self.sums[-1] * _BASE + _key(text)) % _PRIME)
            self.all_length += len(text)
            self.all_linked += min(self.linked, len(text))
        self.text, self.linked = [], 0

    def content(self, start: int) -> int:
        """Hash of the blocks from ``start`` on."""
        return (self.sums[-1] - self.sums[start] * pow(_BASE, len(self.blocks) - start, _PRIME)) % _PRIME

    def end_element(self) -> None:
        e = self.open.pop()
        if len(self.open) < self.skipped_in:
            self.skipped = []
        if len(self.blocks) > e.start:
            if self.nodes and self.nodes[-1][-2:] == (e.start, len(self.blocks)):
                self.nodes.pop()
            in_links = 2 * (self.all_linked - e.linked) > self.all_length - e.length
            weight = (IN_ARTICLE if e.article else 1.0) * (IN_LINKS if in_links else 1.0)
            self.nodes.append((e.path, _key(*e.children), self.content(e.start), len(e.children), weight, e.start, len(self.blocks)))

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        names = " ".join(v for k, v in attrs if k in ("class", "id", "role") and v).lower()
        named = tag not in CONTENT_TAGS and any(map(_TEMPLATE_NAME.fullmatch, names.split()))
        if tag in INLINE_TAGS:
            if (named or self.skipped) and tag not in EMPTY_TAGS:
                self.skipped_in = self.skipped_in if self.skipped else len(self.open)
                self.skipped.append(tag)
            self.links += tag == "a"
            if tag == "br":
                self.text.append(" ")
            return
        self.end_block()
        if tag in EMPTY_TAGS:
            return
        while (last := self.open[-1].tag) in LEFT_OPEN and (LEFT_OPEN[last] is None or tag in LEFT_OPEN[last]):
            self.end_element()
        parent = self.open[-1]
        template = parent.template or tag in TEMPLATE_TAGS and not (tag == "header" and parent.article) or named \
            or any(k == "hidden" for k, _ in attrs)
        kind = f"{tag}.{'.'.join(sorted(set(re.findall('[a-z]+', names))))}"
        if not template:
            parent.children.append(tag)
            parent.places[kind] += 1
        self.open.append(_Element(tag, _key(parent.path, kind, parent.places[kind]), template, parent.article or tag in ("article", "main"),
                                  len(self.blocks), self.all_length, self.all_linked))

    def handle_endtag(self, tag: str) -> None:
        if tag in INLINE_TAGS:
            self.links = max(0, self.links - (tag == "a"))
            if tag in self.skipped:
                del self.skipped[len(self.skipped) - 1 - self.skipped[::-1].index(tag):]
            return
        self.end_block()
        if any(e.tag == tag for e in self.open):
            while self.open[-1].tag != tag:
                self.end_element()
            self.end_element()

    def handle_data(self, data: str) -> None:
        if self.skipped:
            return
        self.text.append(data)
        if self.links:
            self.linked += len(data)


def page_blocks(html: str | None) -> dict:
    """The blocks of a page that may be main text, ``texts``, their hash ``page``, and the ``nodes`` over them.

    A node has hashes of its ``path``, ``look`` and ``content``, its number of
    ``children``, the ``weight`` of its importance, and the blocks from
    ``start`` to before ``end``. The whole page is none: no other distinct page
    has its text.
    """
    page = _Page()
    page.feed(html or "")
    page.close()
    page.end_block()
    while page.open:
        page.end_element()
    del page.nodes[-1:]
    return {"page": page.content(0), "texts": page.blocks, "nodes": [dict(zip(NODE.names, n)) for n in page.nodes]}


NODE = T.StructType([T.StructField(n, T.LongType()) for n in ("path", "look", "content", "children")] + [T.StructField("weight", T.DoubleType())]
                    + [T.StructField(n, T.LongType()) for n in ("start", "end")])


def _entropy(m: Column, total: Column) -> Column:
    """Entropy of counts, from 0 (all alike) to 1 (all different); ``total`` is the sum of n log n."""
    return F.when(m > 1, (m * F.log(m) - total) / (m * F.log(m))).otherwise(1.0)


def template_branches(pages: DataFrame, min_importance: float) -> DataFrame:
    """``_node``: hashes of host, path and content of the branches that are cut.

    A node's importance is the entropy of its content over the host's distinct
    pages, raised towards that of its presentation the more children it has.
    Text that fewer than ``MIN_PAGES`` distinct pages have is never template.
    """
    nodes = pages.select("_host", "_page", F.inline("_nodes"))
    value = lambda says, name: F.struct(F.lit(says).alias("says"), F.col(name).alias("value"))
    values = F.when(F.col("children") > 0, F.array(value(True, "content"), value(False, "look"))).otherwise(F.array(value(True, "content")))
    seen = stored(nodes.select("_host", "_page", "path", "children", "weight", F.explode(values).alias("x"))
            .groupBy("_host", "path", "x", "_page").agg(F.max("children").alias("children"), F.max("weight").alias("weight"))
            .groupBy("_host", "path", "x").agg(F.count("*").alias("n"), F.sum("children").alias("children"), F.sum("weight").alias("weight")))
    says, n = F.col("x.says"), F.col("n")
    total = lambda of, what: F.sum(F.when(of, what))
    measure = lambda of: _entropy(total(of, n), total(of, n * F.log(n)))
    content, look = measure(says), measure(~says)
    share = 1 - F.pow(F.lit(CONTENT_WEIGHT), total(says, F.col("children")) / total(says, n))
    importance = (content + share * F.greatest(look - content, F.lit(0.0))) * total(says, F.col("weight")) / total(says, n)
    low = seen.groupBy("_host", "path").agg(importance.alias("importance")).where(F.col("importance") < min_importance)
    repeated = seen.where(says & (n >= MIN_PAGES)).select("_host", "path", F.col("x.value").alias("content"))
    return repeated.join(broadcast_if_small(stored(low)), ["_host", "path"]).select(_node_key(F.col("path"), F.col("content")).alias("_node"))


def _node_key(path: Column, content: Column) -> Column:
    return F.xxhash64(F.col("_host"), path, content)


def extract_main_text(df: DataFrame, html_col: str = "html", url_col: str = "url", min_importance: float = 0.6) -> DataFrame:
    """Replace the page source by its main text, in the new column ``text``: one line for each block, white space made single.

    A null or empty page has an empty text. Pages with a null address form one
    host. Pages that repeat count once, so they stay whole. A column ``text``
    of ``df`` is replaced; all others stay.
    """
    df = df.drop("text")
    host = F.lower(F.coalesce(F.regexp_extract(url_col, r"^[^:]*://([^/?#]*)", 1), F.lit("")))
    others = [f for f in df.schema if f.name != html_col]

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, html_col):
                found = [page_blocks(x) for x in part.column(html_col).to_pylist()]
                rest = part.drop_columns([html_col])
                yield pa.record_batch([*rest.columns, pa.array([x["page"] for x in found], pa.int64()),
                                       pa.array([x["texts"] for x in found], pa.list_(pa.string())), pa.array([x["nodes"] for x in found], node)],
                                      [*rest.schema.names, "_page", "_texts", "_nodes"])

    node = pa.list_(pa.struct([(f.name, pa.float64() if f.name == "weight" else pa.int64()) for f in NODE]))
    schema = T.StructType([*others, T.StructField("_host", T.StringType()), T.StructField("_page", T.LongType()),
                           T.StructField("_texts", T.ArrayType(T.StringType())), T.StructField("_nodes", T.ArrayType(NODE))])
    pages = df.withColumn("_host", host).select(*[f.name for f in others], "_host", html_col).mapInArrow(parse, schema)
    pages = stored(pages.withColumn("_row", F.monotonically_increasing_id()))
    low = broadcast_if_small(stored(template_branches(pages, min_importance)))
    nodes = pages.select("_row", "_host", F.inline("_nodes"))
    cut = (nodes.withColumn("_node", _node_key(F.col("path"), F.col("content"))).join(low, "_node", "left_semi")
           .groupBy("_row").agg(F.collect_list(F.struct("start", "end")).alias("_cut")))
    kept = F.filter("_texts", lambda _, i: ~F.exists("_cut", lambda n: (n.start <= i) & (i < n.end)))
    length = lambda texts: F.length(F.array_join(texts, ""))
    text = F.when(F.col("_cut").isNull(), F.col("_texts")).otherwise(
        let(kept, lambda k: F.when(length(k) < (1 - MOST) * length(F.col("_texts")), F.col("_texts")).otherwise(k)))
    return pages.join(broadcast_if_small(stored(cut)), "_row", "left").select(*[f.name for f in others], F.array_join(text, "\n").alias("text"))
