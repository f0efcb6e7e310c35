"""Main text of web pages, by deducing the template that a host's pages share.

A page's containers (``div``, ``article``, ``nav`` ...) are named by their path of tags and
classes. A container without an end tag ends with the one around it or with the page, as in
browsers, so that the containers of every page nest. For every path of a host, the numbers of
times that each of its pages opens it form its occurrence vector; a keyed sum stands for each
vector, so the vectors of all pages are built in partial sums. Paths with equal vectors form
an equivalence class, which is valid if it is on enough of the host's pages. The valid
classes, nested by their paths, are the template, and what stands between its tags are slots.

A host's text is in the slots that differ between its pages and are not mostly links, above
all in the largest. Names are a hint for the others: menus, footers, adverts or comments are
left out, unless the largest slot lies in the same container, and if the largest slot lies in
an article, so are small slots outside articles. A slot with the same text on most pages is kept
only between blocks of the text, as the headings of recipes are. Text in a container that is no part of the
template belongs to the slot around it. A page without any text in its host's slots is judged
like a host of its own.

NULL and empty pages give an empty text. Pages whose url has no host share one template;
repeated rows count as pages of their own.
"""

from __future__ import annotations

import html
import re
import zlib
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retail_analytics.llm.tables import written

LEAST_SHARE = 0.1  # of a host's pages, for a valid class
LEAST_CHARS = 200  # a page, for text in a container named like furniture, if no other pages show that it differs
SMALL = 0.1  # of the largest slot's text a page

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|noscript|template|iframe|svg|textarea|select)\b(?:[^>\"']|\"[^\"]*\"|'[^']*')*+>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][a-z0-9:-]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>"
    r"|<[!?/][^>]*>|([^<]+|<)",
    re.DOTALL | re.IGNORECASE,
)
ATTRIBUTE = re.compile(r"\b(?:class|id|role|itemprop)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)
CONTAINERS = frozenset(
    "html head title body main article section div nav header footer aside form ul ol dl menu table"
    " blockquote figure details dialog button fieldset h1 h2 h3 h4 h5 h6".split()
)
BLOCKS = CONTAINERS | frozenset("p li dt dd tr td th pre address hr figcaption summary caption legend option center".split())
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
FURNITURE_TAGS = frozenset("head title nav header footer aside form menu dialog button fieldset".split())
# Words in class names, ids and roles that mark page furniture, and those that mark articles.
FURNITURE_WORDS = frozenset(
    "ad ads advert advertisement advertising sponsor sponsored promo promotion banner nav navbar navigation menu"
    " breadcrumb breadcrumbs sidebar aside footer header masthead comment comments reply replies disqus cookie"
    " cookies consent gdpr notice alert popup modal overlay newsletter subscribe subscription signup login share"
    " sharing social related recommended widget toolbar pagination pager copyright search complementary contentinfo".split()
)
ARTICLE_WORDS = frozenset("article articlebody post entry story".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
UNMARKED_TAGS = HEADINGS | {"html", "body"}  # their names tell of the page, not of their text


@lru_cache(maxsize=4096)
def _label(tag: str, attributes: str) -> str:
    """A container's name in paths; ``-`` before it marks furniture, and ``+`` an article."""
    names = " ".join(next(filter(None, m), "") for m in ATTRIBUTE.findall(attributes))
    names = re.sub(r"\d+", "", re.sub(r"(?<=[a-z])(?=[A-Z])", "-", names)).lower()
    words = set(re.findall(r"[a-z]+", names)) | set(names.split())
    name = ".".join([tag, *sorted(set(re.findall(r"[\w-]+", names)))])
    if tag in UNMARKED_TAGS:
        return name
    if tag in FURNITURE_TAGS or words & FURNITURE_WORDS:
        return f"-{name}"
    return f"+{name}" if tag == "article" or words & ARTICLE_WORDS else name


def read_blocks(page: str) -> tuple[list[tuple[str, str, bool]], dict[str, int]]:
    """A page's text blocks (path, text, whether in links), and how often it opens each path.

    The text of the page's head is left out.
    """
    stack: list[tuple[str, str]] = [("", "")]  # tag, path
    counts: dict[str, int] = defaultdict(int)
    found: list[tuple[str, str, bool]] = []
    piece: list[str] = []
    linked = in_link = 0

    def end_block() -> None:
        nonlocal linked
        if piece:
            raw = "".join(piece)
            text = " ".join(html.unescape(raw).split())
            if text and all(t != "head" for t, _ in stack):
                found.append((stack[-1][1], text, linked * 2 > len(raw)))
            piece.clear()
            linked = 0

    for match in TOKEN.finditer(page):
        closing, tag, attributes, text = match.group(2, 3, 4, 5)
        if text is not None:
            piece.append(text)
            linked += len(text) if in_link else 0
            continue
        if tag is None:
            continue
        tag = tag.lower()
        if tag in BLOCKS:
            end_block()
            if stack[-1][0] == "head" and not closing and tag != "title":
                stack.pop()  # the end tag of a head may be left out
        elif tag == "br":
            piece.append(" ")
        elif tag == "a":
            in_link = not closing
        if tag not in CONTAINERS:
            continue
        if not closing:
            path = f"{stack[-1][1]}/{_label(tag, attributes)}"
            counts[path] += 1
            stack.append((tag, path))
        elif any(t == tag for t, _ in stack):
            while stack.pop()[0] != tag:
                pass
    end_block()
    return found, counts


def _sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per host and path, what a batch of pages adds to the vectors."""
    for batch in batches:
        rows: dict[tuple[str, str], list[int]] = {}
        for host, key, page in zip(*(batch.column(c).to_pylist() for c in ("host", "page_key", "html"))):
            texts: dict[str, list[int]] = defaultdict(lambda: [0, 0, 0])
            found, counts = read_blocks(page)
            for path, text, linked in found:
                own = texts[path]
                own[0] = zlib.crc32(text.encode("utf-8", "replace"), own[0])
                own[1] += len(text)
                own[2] += len(text) * linked
            for path, opened in [*counts.items(), ("", 1)]:
                text_hash, size, links = texts.get(path, (0, 0, 0))
                row = rows.setdefault((host, path), [0, 0, 0, 0, 1 << 32, -1])
                row[:4] = [row[0] + 1, row[1] + key * opened, row[2] + size, row[3] + links]
                row[4:] = [min(row[4], text_hash), max(row[5], text_hash)]
        columns = [*zip(*rows), *zip(*rows.values())] or [()] * 8
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, pa.string() if k < 2 else pa.int64()) for k, c in enumerate(columns)], names=_SUM_NAMES
        )


_SUM_NAMES = ["host", "path", "pages", "opened", "chars", "link_chars", "least_text", "most_text"]


class Slot(NamedTuple):
    path: str
    pages: int
    chars: int
    link_chars: int
    constant: bool = False  # the same text on all its pages


def choose_slots(of_pages: int, slots: list[Slot]) -> tuple[list[str], list[str]]:
    """The paths of those slots that hold the text of a host with ``of_pages`` pages, and of those that may lie within it.

    The second kind has the same text on most pages, such as the headings of recipes.
    """
    filled = [s for s in slots if s.chars]
    differing = [s for s in filled if not (s.constant and s.pages > 2 and s.pages * 2 > of_pages)]
    few_links = {s.path for s in filled if s.link_chars * 2 <= s.chars}
    shown = lambda s: of_pages > 2 or "/-" not in s.path
    able = [s for s in differing if s.path in few_links and (shown(s) or s.chars >= LEAST_CHARS * s.pages)]
    if not able:
        return [], []
    main = max(able, key=lambda s: (shown(s), s.chars, s.path))
    around = main.path.split("/")

    def holds_text(s: Slot) -> bool:
        own = s.path.split("/")
        shared = next((k for k, (a, b) in enumerate(zip(own, around)) if a != b), min(len(own), len(around)))
        if any(name.startswith("-") for name in own[shared:]):
            return False
        if "/+" not in main.path:
            return s.path in few_links
        small = s.chars * main.pages < SMALL * main.chars * s.pages and own[-1].partition(".")[0] not in HEADINGS
        return "/+" in s.path or s.path in few_links and not small

    text = [s.path for s in differing if holds_text(s)]
    return text, [s.path for s in filled if s not in differing and holds_text(s)]


def _chosen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        hosts, of_pages, slots = (batch.column(c).to_pylist() for c in ("host", "of_pages", "slots"))
        chosen = [choose_slots(n or 0, [Slot(**s) for s in own]) for n, own in zip(of_pages, slots)]
        paths = [[s["path"] for s in own] for own in slots]
        texts = pa.list_(pa.string())
        yield pa.RecordBatch.from_arrays(
            [pa.array(hosts, pa.string()), pa.array(paths, texts), pa.array([c for c, _ in chosen], texts), pa.array([c for _, c in chosen], texts)],
            names=["of_host", "template", "text_slots", "inner_slots"],
        )


def templates(pages: DataFrame) -> DataFrame:
    """For each host of ``pages`` (host, page_key, html): the template's paths, those of its text, and those that may lie within it."""
    schema = "host string, path string, " + ", ".join(f"{n} long" for n in _SUM_NAMES[2:])
    paths = pages.mapInArrow(_sums, schema).groupBy("host", "path").agg(
        *[F.sum(n).alias(n) for n in _SUM_NAMES[2:6]], F.min("least_text").alias("least_text"), F.max("most_text").alias("most_text")
    )
    of_pages = F.max(F.when(F.col("path") == "", F.col("pages"))).over(Window.partitionBy("host"))
    valid = paths.withColumn("of_pages", of_pages).where(F.col("pages") >= F.col("of_pages") * LEAST_SHARE)
    classes = valid.groupBy("host", "of_pages", "opened", "pages").agg(
        F.collect_list(F.struct("path", "pages", "chars", "link_chars", (F.col("least_text") == F.col("most_text")).alias("constant"))).alias("members")
    )
    hosts = classes.groupBy("host", "of_pages").agg(F.flatten(F.collect_list("members")).alias("slots"))
    return hosts.mapInArrow(
        _chosen, "of_host string, template array<string>, text_slots array<string>, inner_slots array<string>"
    )


def slot_of(path: str, template: frozenset[str]) -> str:
    """The innermost container of the template around ``path``."""
    while path and path not in template:
        path = path.rpartition("/")[0]
    return path


def page_text(page: str, template: frozenset[str], text_slots: frozenset[str], inner_slots: frozenset[str]) -> str:
    """The blocks of a page that lie in slots of text, one on a line, with those of inner slots between them."""
    found = read_blocks(page)[0]
    kept: list[str] = []
    between: list[str] = []
    for path, text, _ in found:
        slot = slot_of(path, template)
        if "/-" in path[len(slot):]:
            continue
        if slot in text_slots:
            kept += [*between, text]
            between = []
        elif slot in inner_slots and kept:
            between.append(text)
    if not kept:
        sizes: dict[str, list[int]] = defaultdict(lambda: [0, 0])
        for path, text, linked in found:
            sizes[path][0] += len(text)
            sizes[path][1] += len(text) * linked
        own = set(choose_slots(1, [Slot(path, 1, *size) for path, size in sizes.items()])[0])
        kept = [text for path, text, _ in found if path in own]
    return "\n".join(kept)


def extract(pages: DataFrame) -> DataFrame:
    """page_id, url and the main ``text`` of each page."""
    host = F.coalesce(F.lower(F.regexp_extract("url", r"^[^:/?#]*:?//(?:[^/?#@]*@)?([^/?#:]*)", 1)), F.lit(""))
    key = F.pmod(F.xxhash64("page_id", "url"), F.lit(2**31 - 1)) + 1
    rows = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"), host.alias("host"), key.alias("page_key"))
    template = written(templates(rows.select("host", "page_key", "html")), "templates")

    def extracted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sets = lru_cache(maxsize=256)(lambda paths: frozenset(paths))
        for batch in batches:
            texts = [
                page_text(page, *(sets(tuple(paths or ())) for paths in of_host))
                for page, *of_host in zip(*(batch.column(c).to_pylist() for c in ("html", "template", "text_slots", "inner_slots")))
            ]
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())], names=["page_id", "url", "text"]
            )

    types = dict(pages.dtypes)
    with_template = rows.drop("page_key").join(template, F.col("host") == F.col("of_host"), "left")
    return with_template.select("page_id", "url", "html", "template", "text_slots", "inner_slots").mapInArrow(
        extracted, f"page_id {types['page_id']}, url {types['url']}, text string"
    )
