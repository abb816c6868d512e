"""Main text of web pages by wrapper induction.

Pages of a host come from a few templates. Each text is counted by its place in
the trees of all the host's pages: text that stays the same from page to page is
the template, text that varies is content. Every page then gives its content.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sightline.session import send_if_small, store

LEAST_PAGES = 3

_DIGITS = re.compile(r"\d+")

_TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)>|<[!?/][^>]*+>""",
                  re.DOTALL)
# The same for pages with a quote that never closes: a tag ends at the next ">".
_PLAIN_TAG = re.compile(r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*+)([^>]*+)>|<[!?/][^>]*+>", re.DOTALL)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.IGNORECASE)
# Elements whose content is not markup, and those that never hold an article's text.
_RAW = frozenset("script style title textarea noscript template iframe svg noembed noframes".split())
_NEVER = frozenset("head nav footer aside form menu dialog button select object video audio canvas".split())
_BLOCKS = _NEVER | frozenset(
    "html body article main section header div p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd table caption thead tbody tfoot tr "
    "td th blockquote pre figure figcaption address details summary fieldset center hgroup xmp".split())
_ROOTS = ("article", "main")
_LEAVES = frozenset("p h1 h2 h3 h4 h5 h6 ul ol dl table blockquote pre figure xmp".split())
# An opened element ends an open one of these kinds.
_ENDS = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("td", "th", "tr"), "td": ("td", "th"),
         "th": ("td", "th")}
# Last words of class, id and role names that mark menus, adverts, notices, sidebars and reader comments.
_ASIDE = re.compile(r"(?:^|[-_])(?:ad|ads|advert|adverts|advertisement|sponsor|sponsored|promo|banner|cookie|cookies|"
                    r"consent|notice|popup|modal|newsletter|subscribe|share|sharing|social|related|sidebar|widget|"
                    r"menu|nav|navbar|navigation|breadcrumb|breadcrumbs|pagination|pager|footer|comment|comments|"
                    r"disqus|replies|complementary|contentinfo)$", re.IGNORECASE)


class Node:
    """A block element: its label, and its texts and child elements in page order."""

    __slots__ = ("tag", "label", "parts", "aside")

    def __init__(self, tag: str, names: str = "", aside: bool = False):
        self.tag, self.label, self.aside = tag, f"{tag}.{names}" if names else tag, aside
        self.parts: list[str | Node] = []


def _tags(page: str) -> Iterator[tuple[str, re.Match | None]]:
    """The text before each tag or comment of a page, and that tag; the last text has none.

    Takes time in proportion to the page, whatever is left open in it: what
    follows the last ">" is text, and one unclosed quote ends the search for others.
    """
    at = start = 0
    pattern, last = _TAG, page.rfind(">")
    while (start := page.find("<", start)) >= 0 and (start < last or page.startswith("<!--", start)):
        found = pattern.match(page, start)
        if found is None and pattern is _TAG and page[start + 1:start + 3].strip("/")[:1].isalpha():
            pattern = _PLAIN_TAG
            continue
        if found is None:
            start += 1
            continue
        at, text = found.end(), page[at:start]
        start = yield text, found
        start = at = start or at
    yield page[at:], None


def parse(page: str) -> Node:
    """Tree of a page's block elements; inline elements only contribute their text."""
    root = Node("html")
    stack, opened = [root], Counter()
    tags = _tags(page)
    text, found = next(tags)
    while found:
        if text:
            stack[-1].parts.append(html.unescape(text))
        goes_on = None
        closing, tag, attributes = found[1], (found[2] or "").lower(), found[3]
        if tag == "br":
            stack[-1].parts.append(" ")
        elif tag == "hr":
            stack[-1].parts.append(Node("hr"))
        elif tag in _RAW or tag == "xmp":
            if not closing and not attributes.endswith("/"):
                end = _raw_end(tag).search(page, found.end())
                goes_on = end.end() if end else len(page)
                if tag == "xmp":  # shown as it is written
                    stack[-1].parts.append(shown := Node(tag))
                    shown.parts.append(page[found.end():end.start() if end else len(page)])
        elif tag in _BLOCKS and tag not in ("html", "body"):
            if not closing:
                while stack[-1].tag == "p" or stack[-1].tag in _ENDS.get(tag, ()):
                    opened[stack.pop().tag] -= 1
                names = " ".join(next(filter(None, n), "") for n in _NAMES.findall(attributes)) if attributes else ""
                aside = tag in _NEVER or tag == "header" and not any(opened[r] for r in _ROOTS) or (
                    tag not in _ROOTS and any(map(_ASIDE.search, names.split())))
                node = Node(tag, names, aside)
                stack[-1].parts.append(node)
                stack.append(node)
                opened[tag] += 1
            elif opened[tag]:
                while (ended := stack.pop()).tag != tag:
                    opened[ended.tag] -= 1
                opened[tag] -= 1
        text, found = next(tags) if goes_on is None else tags.send(goes_on)
    stack[-1].parts.append(html.unescape(text))
    return root


@lru_cache(maxsize=None)
def _raw_end(tag: str) -> re.Pattern:
    return re.compile(rf"</{tag}\s*>", re.IGNORECASE)


def read_page(page: str) -> tuple[list[str], list[int | None], int, list[tuple[int, int | None]]]:
    """Texts of a page that may be content, and where they stand.

    Returns the texts; for each a mark of its place and wording, or None within
    an article; a number for the page's set of blocks outside articles; and each
    of these blocks, once by itself and once with every mark in it.
    """
    texts, marks, run = [], [], []
    seen: set[tuple[int, int | None]] = {(0, None)}
    # Parts still to read, the element's place, the block around it, and whether it is in an article or a leaf.
    stack = [(iter(parse(page).parts), 0, 0, False, False)]
    while stack:
        parts, place, block, article, leaf = stack[-1]
        part = next(parts, None)
        if isinstance(part, str):
            run.append(part)
            continue
        if text := " ".join("".join(run).split()):
            texts.append(text)
            marks.append(None if article else _number(place, text))
            if not article:
                seen.add((block, marks[-1]))
        run = []
        if part is None:
            stack.pop()
        elif not part.aside:
            article = article or part.tag in _ROOTS
            if not article:
                place = _number(place, _DIGITS.sub("", part.label))
                leaf = leaf or part.tag in _LEAVES
                if not leaf:
                    block = place
                    seen.add((block, None))
            stack.append((iter(part.parts), place, block, article, leaf))
    shape = _number(0, " ".join(map(str, sorted(block for block, mark in seen if mark is None))))
    return texts, marks, shape, list(seen)


def _number(place: int, text: str) -> int:
    return int.from_bytes(blake2b(f"{place} {text}".encode("utf-8", "replace"), digest_size=8).digest(), "big", signed=True)


def _constant(seen: DataFrame, *group: str) -> DataFrame:
    """Marks found on every distinct page that has their block: the columns of ``group`` and mark."""
    counts = (seen.groupBy(*group, "block", "mark").agg(F.countDistinct("body").alias("n"))
              .where(F.col("n") >= LEAST_PAGES))
    every = counts.where(F.col("mark").isNull()).drop("mark")
    return counts.where(F.col("mark").isNotNull()).join(every, [*group, "block", "n"]).select(*group, "mark")


def host_templates(read: DataFrame) -> DataFrame:
    """The texts that belong to the template of each host's pages of one shape: host, shape, fixed (their marks).

    All pages count, those with the same texts once. A text belongs to the
    template if it is on every page of the host that has its block, or on every
    page of the shape, as templates may fill the same block differently.
    """
    seen = read.where(F.col("host").isNotNull()).select("host", "shape", "body", F.inline("seen"))
    fixed = (seen.where(F.col("mark").isNotNull()).select("host", "shape", "mark").distinct()
             .join(_constant(seen, "host"), ["host", "mark"]).select("host", "shape", "mark")
             .unionByName(_constant(seen, "host", "shape")))
    return fixed.groupBy("host", "shape").agg(F.collect_set("mark").alias("fixed"))


def _host(url: str):
    return F.lower(F.regexp_extract(url, r"^[a-zA-Z][a-zA-Z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1))


def extract_text(pages: DataFrame, key: str = "page_id", url: str = "url", page: str = "html") -> DataFrame:
    """Main text of every page: key, url, text and n_chars.

    The text is the article without menus, headers, footers, sidebars, notices,
    adverts, forms and reader comments. Outside article and main elements, texts
    of the host's template are left out too, once ``LEAST_PAGES`` pages with
    different texts show it. White space within a block becomes one space;
    blocks are joined by line breaks. Null and empty pages have an empty text;
    of pages without a host no template is known. Returns one row per input row;
    other columns of ``pages`` are not read.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, marks, shapes, seen = zip(*(read_page(value or "") for value in batch.column(3).to_pylist())) \
                if batch.num_rows else ((), (), (), ())
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:3], pa.array(texts, pa.list_(pa.string())), pa.array(marks, pa.list_(pa.int64())),
                 pa.array(shapes, pa.int64()),
                 pa.array([[{"block": b, "mark": m} for b, m in s] for s in seen],
                          pa.list_(pa.struct([("block", pa.int64()), ("mark", pa.int64())])))],
                ["key", "url", "host", "texts", "marks", "shape", "seen"])

    kind = pages.schema[key].dataType.simpleString()
    blocks = store(
        pages.select(F.col(key).alias("key"), F.col(url).alias("url"), _host(url).alias("host"), F.col(page).alias("page"))
        .mapInArrow(read, f"key {kind}, url string, host string, texts array<string>, marks array<long>, shape long, "
                          "seen array<struct<block: long, mark: long>>")
        .withColumn("body", F.xxhash64("texts")), "page-blocks", compression="zstd")
    kept = F.filter("texts", lambda text, k: ~F.coalesce(F.array_contains("fixed", F.get("marks", k)), F.lit(False)))
    text = F.array_join(F.when(F.col("fixed").isNull(), F.col("texts")).otherwise(kept), "\n")
    # The templates go to the pages where their size allows: a third of all pages may be of one host.
    templates = send_if_small(store(host_templates(blocks), "page-templates"))
    return (blocks.join(templates, ["host", "shape"], "left")
            .select(F.col("key").alias(key), F.col("url").alias(url), text.alias("text"))
            .withColumn("n_chars", F.length("text").cast("long")))
