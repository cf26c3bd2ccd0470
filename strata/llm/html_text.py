"""Main text of web pages by template deduction from equivalence classes.

Pages of one host come from few templates.  A page is read as a sequence of text blocks,
each in a slot: the path of containers around it (``article``, ``div.story``, ...).  What a
slot holds is told by how it occurs over all pages of the host, inside ``article``
elements and outside:

* the slot with the most changing text tells the host's articles apart;
* a slot is a fixed part of the template if its texts come back with other articles: a
  notice on every page, or adverts that take turns.  Copies of one article count once.
  Slots whose names say that they credit or date an article are part of it all the same;
* slots that occur on exactly the same pages form an equivalence class.

Tags and names give hints.  Navigation, comments and the like are left out at once.  Where
``article`` or ``main`` elements have changing slots, these are the article; elsewhere it is
the class with the most changing text, which leaves out slots that come and go.

Occurrences are compared through hashes combined over pages, so the pages of a host are
never gathered.
"""

from __future__ import annotations

import html
import re
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import small_or_shuffled, stash

# A slot needs to come with so many articles before equal text marks it as fixed.
MIN_PAGES = 3
# Templates, one row of a few slot names per host, are broadcast up to this many.
HOSTS = 200_000

CONTAINERS = frozenset(
    "article aside blockquote body details dialog div dl figure footer form head header main menu nav ol section table ul".split()
)
BLOCKS = CONTAINERS | frozenset(
    "address caption center dd dt fieldset figcaption h1 h2 h3 h4 h5 h6 hr html li p pre summary tbody td tfoot th thead title tr".split()
)
# Elements whose content is never article text.
HIDDEN = frozenset("button canvas datalist iframe noscript object script select style svg template textarea".split())
# Those of them that hold anything but markup: left open, they run to the end of the page.
RAW_TEXT = frozenset("iframe script style textarea".split())
ASIDE_TAGS = frozenset("aside dialog footer form head menu nav".split())
# Classes, ids and roles that mark a container as no part of the article.
ASIDE_WORDS = frozenset(
    "ad ads advert advertisement alert banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus "
    "footer login menu modal nav navbar navigation newsletter notice notices pagination popup promo related replies "
    "search share sidebar social sponsor sponsored subscribe widget".split()
)
# Names of the parts of an article that come back with other articles, such as its author's name.
CREDIT_WORDS = ("author", "byline", "credit", "date", "dateline")

_TAG = re.compile(r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:\"[^\"]*\"|'[^']*'|[^>\"'])*+)>|<[!?/][^>]*(?:>|\Z)", re.S)
_NAMES = re.compile(r"(?:^|\s)(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)
_OPEN_END = re.compile(r"<[a-zA-Z][^<>]*\Z")


@dataclass
class _Container:
    tag: str
    path: str = ""
    parent: _Container | None = None
    article: bool = False  # is or lies in an article or main element
    aside: bool = False  # lies beside the article by its tag
    named_aside: bool = False  # its names say that it lies beside the article
    size: int = 0  # characters of text inside


def _open(tag: str, attributes: str, parent: _Container) -> _Container:
    names = " ".join(next(filter(None, m.groups()[1:]), "") for m in _NAMES.finditer(attributes)).lower().split()
    label = ".".join(sorted(re.sub("[0-9]+", "0", name) for name in names)[:3])
    # The header of a site is beside the article, that of the article is part of it.
    site_header = not parent.article and tag == "header"
    named = not ASIDE_WORDS.isdisjoint(names) or (not parent.article and "header" in names)
    return _Container(
        tag,
        f"{parent.path}/{tag}.{label}" if label else f"{parent.path}/{tag}",
        parent,
        parent.article or tag in ("article", "main"),
        parent.aside or tag in ASIDE_TAGS or site_header,
        named and tag not in ("body", "main", "article"),
    )


def _clear_way_to_article(containers: list[_Container]) -> None:
    """Whatever its names say, a container that holds the article is not beside it.

    The article is the ``article`` element with most text, or else such a ``main``.  Then
    the names of containers hold for all that is inside them.
    """
    for container in reversed(containers):
        container.parent.size += container.size
    for tag in ("article", "main"):
        found = max((c for c in containers if c.tag == tag and c.size), key=lambda c: c.size, default=None)
        if found:
            while found:
                found.named_aside = False
                found = found.parent
            break
    for container in containers:  # parents come first
        container.aside = container.aside or container.named_aside or container.parent.aside


def page_blocks(page: str | None) -> list[dict]:
    """The text blocks of a page in order: ``slot``, ``article``, ``aside`` and ``text``.

    Character references are decoded, white space becomes single spaces, markup, scripts,
    styles and comments go.  Broken markup is read as far as it makes sense.
    """
    page = page or ""
    cut = _OPEN_END.search(page, max(0, page.rfind("<")))
    if cut:
        page = page[: cut.start()]
    blocks: list[dict] = []
    top = _Container("")
    stack: list[_Container] = [top]
    containers: list[_Container] = []
    holders: list[_Container] = []  # of the blocks
    parts: list[str] = []

    def flush() -> None:
        text = " ".join(html.unescape("".join(parts)).split())
        parts.clear()
        if text:
            blocks.append({"slot": stack[-1].path, "article": stack[-1].article, "text": text})
            holders.append(stack[-1])
            if not stack[-1].aside:
                stack[-1].size += len(text)

    at, end = 0, len(page)
    while at < end:
        found = _TAG.search(page, at)
        if not found:
            parts.append(page[at:])
            break
        parts.append(page[at : found.start()])
        at = found.end()
        tag = (found.group(2) or "").lower()
        if not tag:
            continue
        closing = found.group(1) == "/"
        if tag in HIDDEN:
            if not closing and not found.group(3).endswith("/"):
                close = re.compile(rf"</{tag}\b[^>]*>", re.I).search(page, at)
                at = close.end() if close else end if tag in RAW_TEXT else at
            continue
        if tag == "br":
            parts.append(" ")
        if tag not in BLOCKS:
            continue
        flush()
        if tag not in CONTAINERS:
            continue
        if closing:
            depth = next((i for i in range(len(stack) - 1, 0, -1) if stack[i].tag == tag), None)
            if depth is not None:
                del stack[depth:]
        else:
            if tag == "body":
                del stack[1:]
            stack.append(_open(tag, found.group(3), stack[-1]))
            containers.append(stack[-1])
    flush()
    _clear_way_to_article(containers)
    return [block | {"aside": holder.aside} for block, holder in zip(blocks, holders, strict=True)]


def main_text(pages: DataFrame, key: str = "page_id", url: str = "url", html_column: str = "html") -> DataFrame:
    """One row per page: the key, the url and ``text``, its blocks joined by newlines.

    Null and empty pages, and pages without an article, give an empty text.  Pages with a
    null url form a host of their own.  Repeated rows are each returned, other columns
    ignored.
    """
    block = "struct<slot:string,article:boolean,aside:boolean,text:string>"

    @F.arrow_udf(f"array<{block}>")
    def parse(column: pa.Array) -> pa.Array:
        kind = pa.struct([("slot", pa.string()), ("article", pa.bool_()), ("aside", pa.bool_()), ("text", pa.string())])
        return pa.array([page_blocks(p) for p in column.to_pylist()], pa.list_(kind))

    host = F.coalesce(F.regexp_extract(F.lower(F.col(url)), r"^[a-z][a-z0-9+.-]*://([^/?#]*)", 1), F.lit(""))
    # What lies beside the article by its path is left behind at once.
    parsed = pages.select(
        F.col(key).alias("_key"), F.col(url).alias("_url"), host.alias("host"), parse(F.col(html_column)).alias("blocks")
    )
    read = stash(parsed.withColumn("blocks", F.filter("blocks", lambda b: ~b["aside"])), "page-blocks")

    # Per page and slot, one hash of the text in it.
    page = F.xxhash64("_key", "_url")
    marked = F.exists("blocks", lambda b: b["article"])
    uses = (
        read.select("host", page.alias("page"), F.xxhash64("blocks").alias("body"), marked.alias("marked"), F.explode("blocks").alias("b"))
        .groupBy("host", "page", "body", "marked", "b.slot")
        .agg(
            F.sum(F.length("b.text")).alias("chars"),
            F.bit_xor(F.xxhash64("b.text")).alias("content"),
            F.max("b.article").alias("article"),
        )
    )
    uses = stash(uses, "page-slots")
    changing = uses.groupBy("host", "slot", "content").agg(F.max("chars").alias("chars"), F.max("article").alias("article"))
    changing = changing.groupBy("host", "slot").agg(F.sum("chars").alias("chars"), F.max("article").alias("article"))
    leading = changing.groupBy("host").agg(F.max_by("slot", F.struct("article", "chars", "slot")).alias("leading"))
    leading = small_or_shuffled(stash(leading, "leading-slots"), HOSTS)

    # The article of a page is named by the text of the leading slot, or by all its text.
    subjects = uses.join(leading, "host").where("slot = leading").select("host", "page", F.col("content").alias("subject"))
    told = uses.join(subjects, ["host", "page"], "left").withColumn("subject", F.coalesce("subject", "body"))
    texts = told.groupBy("host", "slot", "content").agg(F.count_distinct("subject").alias("articles"))
    slots = texts.groupBy("host", "slot").agg(F.sum("articles").alias("articles"), F.count("content").alias("texts"))
    fixed = slots.join(leading, "host").where((F.col("articles") >= MIN_PAGES) & (2 * F.col("texts") <= F.col("articles")))
    credits = F.col("slot").rlike(rf"\.({'|'.join(CREDIT_WORDS)})(\.|/|$)")
    fixed = stash(fixed.where((F.col("slot") != F.col("leading")) & ~credits).select("host", "slot"), "fixed-slots")

    # On pages without an article element, the class with the most text that changes.
    open_slots = uses.where("NOT marked").groupBy("host", "slot").agg(F.bit_xor("page").alias("class"), F.sum("chars").alias("chars"))
    classes = open_slots.join(fixed, ["host", "slot"], "left_anti").groupBy("host", "class")
    classes = classes.agg(F.sum("chars").alias("chars"), F.collect_set("slot").alias("slots"))
    main = classes.groupBy("host").agg(F.max_by("slots", F.struct("chars", "class")).alias("main_slots"))
    template = main.join(fixed.groupBy("host").agg(F.collect_set("slot").alias("fixed_slots")), "host", "full")
    template = small_or_shuffled(stash(template, "page-templates"), HOSTS)

    no_blocks = F.array().cast(f"array<{block}>")
    no_slots = F.array().cast("array<string>")
    own = F.filter("blocks", lambda b: b["article"] & ~F.array_contains(F.coalesce("fixed_slots", no_slots), b["slot"]))
    best = F.filter("blocks", lambda b: F.array_contains("main_slots", b["slot"]))
    all_own = F.filter("blocks", lambda b: b["article"])
    chosen = F.when(F.size(own) > 0, own).when(marked, all_own).otherwise(F.coalesce(best, no_blocks))
    return read.join(template, "host", "left").select(
        F.col("_key").alias(key),
        F.col("_url").alias(url),
        F.array_join(F.transform(chosen, lambda b: b["text"]), "\n").alias("text"),
    )
