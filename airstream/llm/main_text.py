"""The main text of web pages, found by agreement among the pages of a host.

Every page scores its containers by the paragraph text they hold and votes for
the best one under a generalised path: tag and class names from the root down,
without digits.  The votes of a host are summed in Spark, and paths with a
tenth of them or more win.  Each page is then read again with the winning path
that scores best on it, or its own choice where it has none of them.  So a page
with a long comment or a short article still follows its host's template.

Menus, headers, footers, sidebars, notices, adverts, forms, scripts, styles
and reader comments are left out by tag, role and class name.
"""

from __future__ import annotations

import html
import re
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airstream.session import written
from airstream.sources.tables import read_table

WINNING_SHARE = 0.1

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
RAW = frozenset("script style textarea title noscript iframe template".split())
CONTAINERS = frozenset("html body main article section div td center".split())
BLOCKS = CONTAINERS | frozenset(
    "p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd table caption thead tbody tfoot tr th pre blockquote figure figcaption address "
    "details summary hr header footer nav aside form fieldset".split())
BOILERPLATE = frozenset("head nav header footer aside form dialog button select menu svg canvas object".split()) | RAW
BOILERPLATE_ROLES = frozenset("navigation banner contentinfo complementary search dialog alert menu menubar form".split())
BOILERPLATE_NAMES = frozenset(
    "ad ads adv advert adverts advertisement sponsor sponsored promo banner nav navbar navigation menu breadcrumb breadcrumbs header masthead "
    "footer sidebar aside comment comments disqus respond notice notices cookie cookies consent gdpr popup modal overlay newsletter "
    "subscribe subscription signup login search share sharing social related recommended pagination pager toolbar widget".split())
# An open tag is closed by these that follow it at the same level.
CLOSED_BY = {"p": BLOCKS, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "tbody", "tfoot"},
             "td": {"td", "th", "tr", "tbody", "tfoot"}, "th": {"td", "th", "tr", "tbody", "tfoot"}, "option": {"option"}}
SCOPES = frozenset("ul ol dl table article section div main body html blockquote".split())

TAG = re.compile(r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:\"[^\"]*\"|'[^']*'|[^>\"'])*)>|<[!?][^>]*>", re.S)
NAMES = re.compile(r"\b(class|id|role|hidden)\b(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+)))?", re.I)


@dataclass
class Element:
    tag: str
    path: str
    parent: Element | None
    left_out: bool
    paragraph_chars: int = 0
    inner_chars: int = 0
    blocks: range | None = field(default=None)


def _opened(tag: str, attributes: str, parent: Element) -> Element:
    classes, left_out = "", parent.left_out or tag in BOILERPLATE
    if attributes.strip():
        for name, *values in NAMES.findall(attributes):
            words = next((v for v in values if v), "").lower().split()
            if name.lower() == "role":
                left_out |= bool(BOILERPLATE_ROLES.intersection(words))
            elif name.lower() == "hidden":
                left_out |= not words
            elif tag not in ("html", "body", "main", "article"):
                left_out |= any(BOILERPLATE_NAMES.intersection(re.split(r"[-_\d]+", w)) for w in words)
            if name.lower() == "class":
                classes = "".join("." + re.sub(r"\d+", "", w) for w in sorted(words))
    return Element(tag, f"{parent.path}/{tag}{classes}", parent, left_out)


def read_page(page: str) -> tuple[list[str], list[Element]]:
    """The page's text blocks outside boilerplate, in order, and its containers with the range of blocks in each."""
    root = Element("", "", None, False)
    current, blocks, containers, text = root, [], [], []
    starts = {id(root): 0}

    def end_block() -> None:
        words = " ".join(html.unescape("".join(text)).split())
        text.clear()
        if words:
            blocks.append(words)
            holder = current
            while holder.parent and holder.tag not in CONTAINERS:
                holder = holder.parent
            holder.paragraph_chars += len(words)

    def close(element: Element) -> None:
        nonlocal current
        end_block()
        while True:
            done, current = current, current.parent
            done.blocks = range(starts.pop(id(done)), len(blocks))
            if done is element:
                return

    at = 0
    while at < len(page):
        found = TAG.search(page, at)
        if not current.left_out:
            text.append(page[at:found.start() if found else len(page)])
        if not found:
            break
        at = found.end()
        if not found[2]:
            continue
        tag = found[2].lower()
        if found[1]:
            match = current
            while match.parent and match.tag != tag:
                match = match.parent
            if match.parent:
                if tag in BLOCKS or match is not current:
                    close(match)
                else:
                    starts.pop(id(current))
                    current = current.parent
            continue
        if tag == "br":
            text.append(" ")
        elif tag in BLOCKS:
            open_tag = current
            while open_tag.parent and open_tag.tag not in SCOPES:
                if tag in CLOSED_BY.get(open_tag.tag, ()):
                    close(open_tag)
                    break
                open_tag = open_tag.parent
            end_block()
        if tag in VOID or found[3].endswith("/") and tag not in BLOCKS:
            continue
        element = _opened(tag, found[3], current)
        if tag in RAW:
            stop = re.compile(rf"</{tag}\b[^>]*>", re.I).search(page, at)
            at = stop.end() if stop else len(page)
            continue
        if tag not in BLOCKS and not element.left_out:
            element.path = current.path
        current = element
        starts[id(element)] = len(blocks)
        if tag in CONTAINERS and not element.left_out:
            containers.append(element)
    end_block()
    while current.parent:
        close(current)
    for element in containers:
        element.parent.inner_chars += 0 if element.tag == "html" else element.paragraph_chars
    return blocks, containers


def best_container(containers: list[Element]) -> Element | None:
    """The container that holds most paragraph text directly or one level down, widened to the article it lies in."""
    best = max(containers, key=lambda e: e.paragraph_chars + e.inner_chars / 2, default=None)
    above = best
    while above is not None:
        if above.tag in ("article", "main"):
            return above
        above = above.parent
    return best


def _host(url: str = "url"):
    return F.lower(F.coalesce(F.regexp_extract(url, r"^[a-zA-Z][\w+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1), F.lit("")))


def _votes(batches):
    for batch in batches:
        best = [best_container(read_page(page)[1]) for page in batch.column(1).to_pylist()]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([b and b.path for b in best], pa.string())], ["host", "path"])


def _text(page: str, winning: list[str]) -> str:
    blocks, containers = read_page(page)
    chosen = best_container([e for e in containers if e.path in winning]) or best_container(containers)
    if chosen is None:
        return "\n".join(blocks)
    # All parts of the page under the chosen path, such as an article in several sections; inner ones lie within outer ones.
    inside = sorted({i for e in containers if e.path == chosen.path for i in e.blocks})
    return "\n".join(blocks[i] for i in inside)


def _extracted(batches):
    for batch in batches:
        texts = [_text(page, winning or []) for page, winning in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist())]
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string())], ["page_id", "url", "text"])


def with_main_text(pages: DataFrame) -> DataFrame:
    """Every page as (page_id, url, text), ``text`` being its blocks joined by line feeds.

    White space inside a block is one space.  Null and empty pages, and pages
    without text outside boilerplate, give an empty text.  Pages with a null
    or relative url vote as one host.  Repeated rows give a row each; an empty
    table gives none.  Other columns are ignored.
    """
    pages = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"))
    votes = (pages.select(_host().alias("host"), "html").mapInArrow(_votes, "host string, path string")
             .where("path is not null").groupBy("host", "path").agg(F.count(F.lit(1)).alias("votes")))
    counted = written(votes, "path_votes")
    # At most ten paths of a host can hold a tenth of its votes.
    winning = (counted.join(counted.groupBy("host").agg(F.sum("votes").alias("all")), "host")
               .where(F.col("votes") >= WINNING_SHARE * F.col("all"))
               .groupBy("host").agg(F.collect_list("path").alias("winning")))
    return (pages.withColumn("host", _host()).join(written(winning, "winning_paths"), "host", "left")
            .select("page_id", "url", "html", "winning").mapInArrow(_extracted, "page_id long, url string, text string"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every page, with its length."""
    return with_main_text(read_table(spark, tables_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))
