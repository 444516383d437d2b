"""Main text of web pages, by deducing the template that pages of a host share.

A page is a row of tokens: its containers (``div``, ``nav``, ``article``, ...) and its
blocks of text, each told apart by its place in the page's tree.  A token's
occurrence vector says how often each page of the host holds it.  Tokens with
equal vectors form a class; a frequent class that holds a container is made by
the site's template, and so are its texts ("Share this page").  What is left
between template tokens are slots, filled anew for each page.  The article is in
the slots of the container that the host fills with most text, unless markup
names it outright.

Vectors are never built: each page with a token adds a hash of itself and the
count, so vectors compare as single numbers that Spark aggregates before it
shuffles.  Copies count as one page, as they cannot show what varies.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starhouse.session import stored

# A template needs that many different pages, and its tokens this share of them.
LEAST_PAGES = 5
LEAST_SHARE = 0.1

# Elements whose content is never text of the page.
SILENT = "script style title textarea template noscript svg iframe object select button"
# Elements that do not part a text.
INLINE = set("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small "
             "span strike strong sub sup time tt u var wbr".split())
EMPTY = set("area base br col embed hr img input link meta param source track wbr".split())
# Elements that end where another block begins.
LEAVES = set("p h1 h2 h3 h4 h5 h6 li dt dd td th tr option".split())
# Elements around an article, and words in classes, ids and roles that say the same.
ASIDE = set("nav footer aside form dialog menu head".split())
ASIDE_WORDS = set(
    "ad ads advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment comments complementary "
    "consent contentinfo cookie cookies disqus footer gdpr masthead menu modal nav navbar navigation newsletter notice "
    "notices notification pager pagination popup promo promotion related replies respond search share sharing sidebar "
    "signup social sponsor sponsored subscribe toolbar widget".split())
# Labels such as "has-sidebar" tell what is elsewhere.
ABSENT_WORDS = {"has", "no", "with", "without"}

_MARKUP = re.compile(
    rf"<!--.*?(?:-->|\Z)|<({SILENT.replace(' ', '|')})\b[^>]*(?<!/)>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-zA-Z][^\s/>]*)((?:[^\"'>]|\"[^\"]*\"|'[^']*')*+)>|<[a-zA-Z/!?][^>]*(?:>|\Z)", re.S | re.I)
_ATTRIBUTE = re.compile(r"\b(class|id|role|itemprop|hidden|aria-hidden|style)\b(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+)))?", re.I)
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


def _token(*parts: str) -> int:
    return xxhash.xxh3_64_intdigest("\x00".join(parts).encode(errors="replace")) - (1 << 63)


class Container:
    """An element that holds blocks; ``chars`` counts its text outside links and asides."""

    __slots__ = ("name", "parent", "depth", "path", "token", "aside", "article", "chars")

    def __init__(self, name: str, attributes: str, parent: Container | None):
        found = {a[0].lower(): a[1] or a[2] or a[3] for a in _ATTRIBUTE.findall(attributes)} if attributes else {}
        names = " ".join(found[key] for key in ("class", "id", "role") if key in found)
        words = set()
        for label in names.split():
            parts = {part.lower() for part in _NAME_PART.findall(label)}
            words |= set() if parts & ABSENT_WORDS else parts
        hidden = ("hidden" in found or found.get("aria-hidden") == "true"
                  or "display:none" in found.get("style", "").replace(" ", "").lower())
        self.name, self.parent, self.chars = name, parent, 0
        self.depth = parent.depth + 1 if parent else 0
        inside = parent.article if parent else False
        self.article = inside or name in ("article", "main") or "articleBody" in found.get("itemprop", "")
        self.aside = bool(parent and parent.aside or name in ASIDE or (name == "header" and not inside) or hidden
                          or (name not in ("html", "body") and words & ASIDE_WORDS)
                          or ("header" in words and not inside and name != "body"))
        self.path = f"{parent.path if parent else ''}>{name}.{re.sub('[0-9]+', '0', names)}"
        self.token = _token(self.path)

    def lies_in(self, token: int) -> bool:
        at = self
        while at and at.token != token:
            at = at.parent
        return at is not None


def read_page(html: str) -> tuple[list[Container], list[tuple[str, Container]]]:
    """The containers of a page, the page itself first, and its blocks of text with the container of each."""
    at = Container("", "", None)
    containers, blocks, pieces, linked, in_link = [at], [], [], 0, False

    def close_block():
        nonlocal linked
        text = " ".join(unescape("".join(pieces)).split())
        pieces.clear()
        if text:
            blocks.append((text, at))
            if not at.aside:
                holder = at
                while holder:
                    holder.chars += max(0, len(text) - linked)
                    holder = holder.parent
        linked = 0

    end = 0
    for tag in _MARKUP.finditer(html):
        if tag.start() > end:
            pieces.append(html[end:tag.start()])
            linked += (tag.start() - end) * in_link
        end = tag.end()
        closing, name = tag[2], (tag[3] or "").lower()
        if name in INLINE:
            if name == "a":
                in_link = not closing
            elif name == "br":
                pieces.append(" ")
        elif name:
            close_block()
            if closing:
                holder = at
                while holder and holder.name != name:
                    holder = holder.parent
                at = holder.parent if holder and holder.parent else at
            elif name not in EMPTY:
                while at.name in LEAVES and at.parent and (name not in LEAVES or at.name == name or at.name[0] in "ph"):
                    if at.name in ("li", "td", "th", "dd") and name not in LEAVES:
                        break  # these may hold blocks
                    if at.name == "tr" and name in ("td", "th"):
                        break
                    at = at.parent
                at = Container(name, tag[4], at)
                containers.append(at)
    pieces.append(html[end:])
    close_block()
    return containers, blocks


def main_container(containers: list[Container]) -> int:
    """The deepest container with over half of the page's text."""
    return max((c for c in containers if 2 * c.chars >= containers[0].chars), key=lambda c: c.depth).token


def main_text(html: str, fixed: set[int] = frozenset(), container: int | None = None) -> str:
    """The article of a page, given its host's ``fixed`` texts and main ``container``.

    Fixed texts go only if more than half of the article stays; else the page
    repeats another page, and is whole.
    """
    containers, blocks = read_page(html)
    blocks = [(text, at) for text, at in blocks if not at.aside]
    inside = [(text, at) for text, at in blocks if at.article]
    if not inside and container is not None:
        inside = [(text, at) for text, at in blocks if at.lies_in(container)]
    if not inside:
        own = main_container(containers)
        inside = [(text, at) for text, at in blocks if at.lies_in(own)]
    slots = [text for text, at in inside if not fixed or _token(at.path, text) not in fixed]
    whole = [text for text, _ in inside]
    return "\n".join(slots if 2 * sum(map(len, slots)) > sum(map(len, whole)) else whole)


def _page_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each page's tokens, with how often it holds them; ``page`` is the same for copies."""
    for batch in batches:
        rows = []
        for host, html in zip(*(column.to_pylist() for column in batch.columns)):
            containers, blocks = read_page(html)
            page = _token(max((text for text, _ in blocks), key=lambda text: (len(text), text), default=""))
            times = Counter(c.token for c in containers)
            for c in {c.token: c for c in containers}.values():
                rows.append((host, c.token, page, times[c.token], c.depth, 0 if c.aside else c.chars))
            for token, n in Counter(_token(at.path, text) for text, at in blocks).items():
                rows.append((host, token, page, n, -1, 0))
        yield pa.RecordBatch.from_pylist([dict(zip(TOKENS.names, row)) for row in rows], TOKENS)


TOKENS = pa.schema([("host", pa.string())] + [(name, pa.int64()) for name in ("token", "page", "times", "depth", "chars")])
_ROOT = _token(">.")


def host_of(url: Column) -> Column:
    """The host of an address in lower case; empty if it has none."""
    return F.lower(F.regexp_extract(F.coalesce(url, F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1))


def deduce_templates(pages: DataFrame, least_pages: int = LEAST_PAGES, least_share: float = LEAST_SHARE) -> DataFrame:
    """For each host with enough different ``pages`` (``url``, ``html``): its ``fixed`` texts and main ``container``.

    Both are tokens.  A host has at most 1 / ``least_share`` times as many fixed texts as a page has tokens on average.
    """
    found = (pages.select(host_of(F.col("url")).alias("host"), "html").where("host != '' and html is not null")
             .mapInArrow(_page_tokens, "host string, token long, page long, times long, depth long, chars long"))
    once = found.groupBy("host", "token", "page").agg(*[F.max(c).alias(c) for c in ("times", "depth", "chars")])
    vectors = (once.groupBy("host", "token")
               .agg(F.count(F.lit(1)).alias("support"), F.bit_xor(F.xxhash64("page", "times")).alias("vector"),
                    F.max("depth").alias("depth"), F.sum("chars").alias("chars"))
               .where(F.col("support") >= least_pages))
    vectors = stored(vectors, "vectors")
    hosts = vectors.where(F.col("token") == _ROOT).select("host", F.col("support").alias("_pages"), F.col("chars").alias("_all"))
    frequent = vectors.join(hosts, "host").where(F.col("support") >= F.col("_pages") * least_share)
    is_container = F.col("depth") >= 0
    of_template = F.max(is_container).over(Window.partitionBy("host", "vector"))
    main = F.when(is_container & (2 * F.col("chars") >= F.col("_all")), F.struct("depth", "chars", "token"))
    return (frequent.withColumn("_template", of_template).groupBy("host")
            .agg(F.collect_set(F.when(F.col("_template") & ~is_container, F.col("token"))).alias("fixed"),
                 F.max(main)["token"].alias("container")))


def extract_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url`` and main ``text`` of every row of ``pages`` (``page_id``, ``url``, ``html``).

    Blocks are joined by line breaks.  Menus, page headers, footers, sidebars,
    notices, adverts, forms, scripts, reader comments and texts of the host's template
    are left out.  A NULL or empty page, or one without an article, gives an empty
    text.  A page without a host, or of a host with few pages, is read by its own
    markup.  Repeated rows give the same text each; other columns are ignored; an
    empty table gives an empty one.
    """
    templates = stored(deduce_templates(pages), "templates")
    joined = (pages.select(F.col("page_id").cast("long"), "url", "html", host_of(F.col("url")).alias("host"))
              .join(templates, "host", "left").select("page_id", "url", "html", "fixed", "container"))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(html.as_py() or "", set(fixed.as_py() or ()), container.as_py())
                     for html, fixed, container in zip(*batch.columns[2:])]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string())],
                                             ["page_id", "url", "text"])

    return joined.mapInArrow(extract, "page_id long, url string, text string")


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Main text of every web page, with its length in characters."""
    pages = spark.read.parquet(f"{sf_dir}/pages.parquet")
    return extract_text(pages).withColumn("n_chars", F.char_length("text").cast("long"))
