"""The main text of web pages, by declared roles and a style tree per site.

Each page is parsed once into text blocks, each with the path of elements that
holds it.  Elements that say what they are (menus, footers, adverts, forms, reader
comments and so on) are left out.

All pages of a host are merged into one style tree: each of its branches is a path of
elements with all the ways in which pages fill it.  Entropy over the pages tells how
much a branch matters.  Its presentation matters as far as pages arrange it differently,
its content as far as they say different things there.  Branches of low importance, which
the site repeats from page to page, are removed from each page.  Where a page declares an
article, that corrects the choice: all of the article stays, and nothing else.

Headings and paragraphs are no branches of their own: a title such as "Ingredients"
may stand on every page, and belongs to the varying text around it.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from starfreight.llm.components import keep

# Branches of less importance (0 to 1) are removed.
LEAST_IMPORTANCE = 0.2
# How much of a branch's importance its content decides, for each arrangement that pages give it.
CONTENT_WEIGHT = 0.9
# Pages of a host that are taken to exist besides those seen, each with content of its own:
# that two or three pages agree says little about the site.
UNSEEN_PAGES = 3
# Unimportant branches of all hosts together that are sent to every worker (8 bytes each);
# with more of them, pages are shuffled to their hosts' branches.
BROADCAST_BRANCHES = 1_000_000

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
NEVER = frozenset("script style noscript template svg math head title nav aside footer form button select "
                  "textarea iframe object canvas audio video dialog menu".split())
BLOCKS = frozenset("address article aside blockquote body caption center dd details div dl dt fieldset figcaption figure "
                   "footer h1 h2 h3 h4 h5 h6 header hr html li main nav ol p pre section summary table tbody td tfoot th "
                   "thead tr ul".split())
# Blocks that are judged with what surrounds them.
PARTS = frozenset("blockquote caption dd dt figcaption h1 h2 h3 h4 h5 h6 li p pre summary th tr".split())
MAIN = frozenset(["article", "main"])
ROLES = frozenset("navigation banner contentinfo complementary search dialog alert alertdialog menu menubar".split())
# Words in class or id that name what is not the article.
NAMES = frozenset("ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent "
                  "cookie cookies disqus footer menu modal nav navbar navigation newsletter notice notices popup promo "
                  "related share sharing sidebar social sponsor sponsored subscribe subscription toolbar widget".split())
# Those of them that also count inside a declared article as a part of a longer name.  The
# others must be the whole name there, as an article may have a part named "market-share".
INSIDE = frozenset("advert adverts advertisement advertising comment comments disqus".split())
_WORDS = re.compile(r"[a-z]+")
_ADVERT = re.compile(r"ads?([-_](banner|block|box|container|slot|unit|wrapper|\d+))?")


def _named_out(names: str, in_article: bool) -> bool:
    """Whether the class and id ``names`` of an element say that it is not part of the article."""
    if not in_article:
        return not NAMES.isdisjoint(_WORDS.findall(names))
    return not INSIDE.isdisjoint(_WORDS.findall(names)) or any(n in NAMES or _ADVERT.fullmatch(n) for n in names.split())


class _Page(HTMLParser):
    """Collects the text blocks of one page."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        # Open elements: name, label in the path, whether left out, whether in an article.
        self.open: list[tuple[str, str, bool, bool]] = []
        self.blocks: list[tuple[tuple[str, ...], str, str, bool]] = []
        self.text: list[str] = []

    def _finish(self) -> None:
        text = " ".join("".join(self.text).split())
        self.text = []
        if text:
            path = tuple(x[1] for x in self.open if x[0] in BLOCKS - PARTS)
            part = next((x[0] for x in reversed(self.open) if x[0] in PARTS), "")
            self.blocks.append((path, part, text, bool(self.open) and self.open[-1][3]))

    def handle_starttag(self, tag: str, attributes: list[tuple[str, str | None]]) -> None:
        if tag in BLOCKS:
            self._finish()
            if tag not in ("html", "body"):
                self._close_open("p", BLOCKS - {"p"})
            if tag in ("li", "tr", "td", "th", "dt", "dd"):
                self._close_open(tag, frozenset(["ul", "ol", "table", "dl"]))
        elif tag == "br":
            self.text.append(" ")
        elif tag in ("body", "main") and self.open and self.open[-1][0] in ("head", "title"):
            self._close_open("head", frozenset())
        if tag in VOID:
            return
        if tag == "body":
            self._close_open("head", frozenset())
        given = {k: v or "" for k, v in attributes}
        names = f"{given.get('class', '')} {given.get('id', '')}".lower()
        inside = self.open[-1] if self.open else ("", "", False, False)
        out = (inside[2] or tag in NEVER or "hidden" in given or given.get("aria-hidden") == "true"
               or given.get("role", "").lower() in ROLES
               or (tag not in ("html", "body", *MAIN) and _named_out(names, inside[3]))
               or (tag == "header" and not inside[3]))
        self.open.append((tag, f"{tag}.{'.'.join(names.split())}" if names.strip() else tag, out, inside[3] or tag in MAIN))

    def handle_startendtag(self, tag: str, attributes: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attributes)
        if tag in ("svg", "math"):
            self.handle_endtag(tag)

    def _close_open(self, tag: str, until: frozenset[str]) -> None:
        """Close the nearest open ``tag`` unless one of ``until`` lies above it."""
        for k in range(len(self.open) - 1, -1, -1):
            if self.open[k][0] == tag:
                del self.open[k:]
                return
            if self.open[k][0] in until:
                return

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCKS:
            self._finish()
        self._close_open(tag, frozenset() if tag in BLOCKS - {"p", "li"} else BLOCKS - {tag})

    def handle_data(self, data: str) -> None:
        if not (self.open and self.open[-1][2]):
            self.text.append(data)


# Most pages of a site share their paths.
@lru_cache(maxsize=100_000)
def _hash(value: tuple[str, ...]) -> int:
    return int.from_bytes(hashlib.blake2b(repr(value).encode("utf-8", "replace"), digest_size=8).digest(), "little", signed=True)


def _read(html: str) -> list[tuple[tuple[str, ...], str, str, bool]]:
    """The text blocks of a page in order: path, part, text, and whether a declared article holds it."""
    page = _Page()
    page.feed(html)
    page.close()
    page._finish()
    return page.blocks


def _with_tree(found: list[tuple[tuple[str, ...], str, str, bool]]) -> tuple[list[tuple[int, str]], list[tuple[int, int | None, int]]]:
    below: dict[tuple[str, ...], list[str]] = {}
    for path, part, _, _ in found:
        for depth in range(len(path) + 1):
            children = below.setdefault(path[:depth], [])
            child = path[depth] if depth < len(path) else part
            # Several blocks of one child element follow each other.
            if depth == len(path) or not children or children[-1] != child:
                children.append(child)
    branches = {path: _hash(path) for path in below}
    return ([(branches[path], text) for path, _, text, _ in found],
            [(branch, branches[path[:-1]] if path else None, _hash(tuple(below[path]))) for path, branch in branches.items()])


def page_blocks(html: str) -> tuple[list[tuple[int, str]], list[tuple[int, int | None, int]]]:
    """The text blocks of a page in order, without what is declared not to be the article, and its style tree.

    A block is (branch, text), where the branch is a hash of the path that holds it.  The
    tree has (branch, the branch above, style) for each path; the style is a hash of how
    the page arranges what lies right below the path.
    """
    return _with_tree(_read(html))


_BLOCK = {"branch": pa.int64(), "text": pa.string()}
_TREE = {"branch": pa.int64(), "above": pa.int64(), "style": pa.int64()}


def _lists(rows: list[list[tuple]], kinds: dict[str, pa.DataType]) -> pa.Array:
    """An array of lists of structs with the fields ``kinds``."""
    columns = [*zip(*(item for row in rows for item in row))] or [()] * len(kinds)
    items = pa.StructArray.from_arrays([pa.array(c, kind) for c, kind in zip(columns, kinds.values())], [*kinds])
    return pa.ListArray.from_arrays(pa.array([0, *accumulate(len(row) for row in rows)], pa.int32()), items)


def _parsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        for start in range(0, whole.num_rows, 500):
            batch = whole.slice(start, 500)
            read = [_read(html.as_py() or "") for html in batch.column("html")]
            found = [_with_tree(page) for page in read]
            inside = [[x[3] for x in page] for page in read]
            yield pa.RecordBatch.from_arrays(
                [batch.column("page"), _lists([blocks for blocks, _ in found], _BLOCK), _lists([tree for _, tree in found], _TREE),
                 pa.array([x if any(x) else None for x in inside], pa.list_(pa.bool_()))], ["page", "blocks", "tree", "article"])


def host_of(url: Column) -> Column:
    """The host of a URL, A-Z lower-cased; empty without one."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def branch_importance(pages: DataFrame) -> DataFrame:
    """The style tree of each host: host, branch and importance (0 to 1).

    ``pages`` has host, blocks and tree.  Copies of one page count once.
    """
    distinct = keep(pages.where("host <> '' and size(tree) > 0").select(
        "host", F.xxhash64("blocks").alias("copy"), "tree",
        F.array_distinct(F.transform("blocks", lambda b: F.struct(b["branch"], F.xxhash64(b["text"]).alias("text")))).alias("content"),
    ).groupBy("host", "copy").agg(F.first(F.struct("tree", "content")).alias("page")).select("host", "page.*"))

    # Presentation: over the pages that have a branch, the entropy of their arrangements of it.
    styles = distinct.select("host", F.inline("tree")).groupBy("host", "branch", "style").agg(F.count("*").alias("n"), F.first("above").alias("above"))
    presentation = keep(styles.groupBy("host", "branch").agg(
        F.first("above").alias("above"), F.sum("n").alias("pages"), F.count("*").alias("styles"), F.sum(F.col("n") * F.log("n")).alias("agreed")))

    # Content: a text that all pages share tells nothing, one that a single page has tells most.
    texts = distinct.select("host", F.inline("content")).groupBy("host", "branch", "text").agg(F.count("*").alias("n"))
    level = texts.groupBy("host", "branch").agg(F.sum("n").alias("texts"), F.sum(F.col("n") * F.log("n")).alias("shared"))
    content, above = level, presentation.select("host", "branch", "above")
    # A branch holds all texts below it, so each level is added to the one above.
    while True:
        level = keep(level.join(above, ["host", "branch"]).where("above is not null").groupBy("host", F.col("above").alias("branch")).agg(
            F.sum("texts").alias("texts"), F.sum("shared").alias("shared")))
        if level.isEmpty():
            break
        content = content.unionByName(level)
    content = content.groupBy("host", "branch").agg(F.sum("texts").alias("texts"), F.sum("shared").alias("shared"))

    most = F.log(F.col("pages") + UNSEEN_PAGES)
    varied = (F.log("pages") - F.col("agreed") / F.col("pages")) / most
    telling = 1 - F.col("shared") / F.col("texts") / most
    weight = F.pow(F.lit(CONTENT_WEIGHT), "styles")
    return presentation.join(content, ["host", "branch"]).select(
        "host", "branch", ((1 - weight) * varied + weight * telling).alias("importance"))


def extract_text(pages: DataFrame) -> DataFrame:
    """The main text of every page: page_id, url, text and n_chars (its code points).

    Blocks follow in page order, one on each line, with white space inside a block
    turned into single spaces.  A null, empty or bare html gives an empty text.  A
    page without a host is judged by its own elements alone.  One row for each row
    of ``pages``, repeated rows included; other columns are ignored.
    """
    rows = pages.select(F.struct("page_id", "url").alias("page"), F.col("html").cast("string").alias("html"))
    kind = rows.schema["page"].dataType.simpleString()
    parsed = keep(rows.mapInArrow(_parsed, f"page {kind}, blocks array<struct<branch:bigint,text:string>>, "
                                  "tree array<struct<branch:bigint,above:bigint,style:bigint>>, article array<boolean>")
                  .withColumn("host", host_of(F.col("page.url").cast("string"))))
    dull = keep(branch_importance(parsed).where(F.col("importance") < LEAST_IMPORTANCE).groupBy("host").agg(F.collect_set("branch").alias("dull")))
    if (dull.agg(F.sum(F.size("dull") + 1)).first()[0] or 0) <= BROADCAST_BRANCHES:
        dull = F.broadcast(dull)
    telling = F.when(F.col("dull").isNull(), F.col("blocks")).otherwise(
        F.filter("blocks", lambda b: ~F.array_contains("dull", b["branch"])))
    left = F.when(F.col("article").isNull(), telling).otherwise(F.filter("blocks", lambda _, k: F.get("article", k)))
    return parsed.join(dull, "host", "left").select(
        "page.page_id", "page.url", F.array_join(F.transform(left, lambda b: b["text"]), "\n").alias("text")).withColumn(
        "n_chars", F.length("text").cast("long"))
