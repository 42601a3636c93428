"""Extracts the main text of web pages with a wrapper inferred for each host.

A page is a stream of text blocks, each with its path of tags. Regions marked as menus,
adverts and the like are left out. The paths of the other blocks are folded, so that a group
that repeats stands once, and those of a host's pages are aligned one after the other into a
wrapper: a sequence of fields, of which a page may lack some and repeat others. Spark then
counts how many pages have each field and each of its texts. Text shared by most of them is
fixed and so page furniture, the rest fills the field's slots. The article is in the region
whose slots hold the long texts; article and main elements only show where regions may begin.
"""

from __future__ import annotations

import hashlib
import html
import json
import re
from collections.abc import Iterator
from difflib import SequenceMatcher

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from genrecast.llm.urls import split_url
from genrecast.session import written

#: Fixed text is the same on so many pages and on more than this share of the pages with its field.
FIXED_ON = 3
FIXED_SHARE = 0.5
#: Text in an article is more likely its own, and fixed only on this share of all pages of the host.
FIXED_IN_ARTICLE = 0.95
#: A form with so many characters in paragraphs and headings, most of its text, is built around a story.
STORY_IN_FORM = 200
#: The longest group of blocks that is recognised when it repeats.
GROUP = 8
#: Names that a tool made up differ from page to page; they have digits or capitals.
_STABLE_NAME = re.compile(r"[a-z]+(?:[-_]+[a-z]+)*")
_FRAME = r"(?:^|/)(article|main)(?![^./])"
_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<svg\b(?:[^>\"']|\"[^\"]*\"|'[^']*')*/>"
    r"|<(script|style|noscript|template|svg|iframe|select|textarea|button|title)\b.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-zA-Z][\w:-]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>|<[!?][^>]*>",
    re.S | re.I,
)
_NAMED = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_INLINE = set("a abbr b bdi bdo big cite code data del dfn em font i ins kbd mark q s samp small span strike strong sub sup time tt u var wbr".split())
_PROSE = set("p h1 h2 h3 h4 h5 h6 blockquote".split())
_VOID = set("area base br col embed hr img input link meta param source track wbr".split())
_FURNITURE = set("nav footer aside form menu dialog header label legend".split())
#: Classes, ids and roles that mark a region as no part of the article.
_MARKS = set(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies"
    " disqus footer header login masthead menu nav navbar navigation newsletter notice notices pagination popup promo promoted"
    " related reply replies search share sharing sidebar signup social sponsor sponsored subscribe toolbar widget"
    " ad-banner ad-container ad-slot comment-form comment-list comments-area contentinfo cookie-banner cookie-consent"
    " cookie-notice main-menu main-nav main-navigation nav-menu newsletter-signup page-footer related-articles related-posts"
    " share-buttons site-footer site-header site-navigation social-links social-share widget-area".split()
)


def page_blocks(page: str | None) -> list[tuple[str, str, bool]]:
    """(path, text, marked as furniture) of every block with text, in page order.

    An element around the page's article is no furniture, whatever its name or class. Nor is a
    form that holds a story, as some servers put a whole page into one; its labels still are.
    """
    blocks, stack, parts, at = [], [], [], 0
    #: For every article or main element the marked elements around it and the length of its text.
    articles: list[list] = []
    #: For every form without a telling name the length of its text, and of that in paragraphs and headings.
    forms: dict[int, list[int]] = {}

    def close() -> None:
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            blocks.append(("/".join(e[1] for e in stack), text, {e[2] for e in stack if e[2]}))
            for e in stack:
                if e[3] is not None:
                    articles[e[3]][1] += len(text)
                if e[2] in forms:
                    forms[e[2]][0] += len(text)
                    forms[e[2]][1] += len(text) * (stack[-1][0] in _PROSE)
        parts.clear()

    page = page or ""
    for m in _TOKEN.finditer(page):
        parts.append(page[at : m.start()])
        at, name = m.end(), (m[3] or "").lower()
        if name == "br":
            parts.append(" ")
        # A head has no text beside its title and may end without a tag, so it is no block of its own.
        if not name or name == "head" or name in _INLINE or name in _VOID and name != "hr":
            continue
        close()
        if m[2]:
            depth = next((i for i in range(len(stack) - 1, -1, -1) if stack[i][0] == name), None)
            if depth is not None:
                del stack[depth:]
        elif name != "hr":
            if stack and stack[-1][0] == "p" or name == "li" and stack and stack[-1][0] == "li":
                stack.pop()
            named = " ".join(x for n in _NAMED.findall(m[4]) for x in n) if m[4] else ""
            inside = any(e[3] is not None for e in stack)
            marks = _MARKS.intersection(named.lower().split()) - ({"header"} if inside else set())
            if name == "header" and inside or name in ("body", "html", "article", "main"):
                marks = set()
            furniture = bool(marks) or name in _FURNITURE and not (name == "header" and inside)
            if name == "form" and not marks:
                forms[m.end()] = [0, 0]
            article = None
            if name in ("article", "main"):
                article = len(articles)
                articles.append([{e[2] for e in stack if e[2]}, 0])
            label = ".".join([name, *sorted({n for n in named.split() if _STABLE_NAME.fullmatch(n)})])
            stack.append((name, label, m.end() if furniture else 0, article))
    parts.append(page[at:])
    close()
    # Cards of other stories are articles too, but far shorter than the page's own.
    longest = max((size for _, size in articles), default=0)
    around = set().union(*(marked for marked, size in articles if size and 2 * size >= longest))
    around |= {form for form, (size, prose) in forms.items() if prose >= STORY_IN_FORM and 2 * prose > size}
    return [(path, text, bool(marked - around)) for path, text, marked in blocks]


def _digest(text: str) -> str:
    return hashlib.blake2b(text.encode("utf-8", "surrogatepass"), digest_size=8).hexdigest()


def _frame(path: str) -> str:
    """The article and main elements on a path, such as "main/article"."""
    return "/".join(re.findall(_FRAME, path))


def fold(paths: list[str]) -> tuple[list[str], list[int]]:
    """The fields of a sequence, in which a group that repeats stands once, and the field of each path."""
    fields: list[str] = []
    places: list[int] = []
    for path in paths:
        places.append(len(fields))
        fields.append(path)
        while size := next((n for n in range(1, GROUP + 1) if fields[-n:] == fields[-2 * n : -n]), 0):
            del fields[-size:]
            i = len(places) - 1
            while i >= 0 and places[i] >= len(fields):
                places[i] -= size
                i -= 1
    return fields, places


def align(a: list[str], b: list[str]) -> list[str]:
    """The fields that fit the pages of both; those that only one has are optional."""
    found: list[str] = []
    for op, i, j, k, m in SequenceMatcher(None, a, b, False).get_opcodes():
        found += a[i:j] if op == "equal" else a[i:j] + b[k:m]
    return fold(found)[0]


def locate(fields: list[str], wrapper: list[str]) -> list[int]:
    """The field of ``wrapper`` that each of a page's ``fields`` fills."""
    found = [-1] * len(fields)
    for i, k, n in SequenceMatcher(None, fields, wrapper, False).get_matching_blocks():
        found[i : i + n] = range(k, k + n)
    # What folding has moved is looked up by its path; the wrapper has every path of its pages.
    return [k if k >= 0 or path not in wrapper else wrapper.index(path) for k, path in zip(found, fields)]


def story_frames(slots: dict[str, tuple[int, int]]) -> list[str]:
    """The frames whose slots hold the host's stories, of {frame: (characters, blocks)}.

    Where the text around inner articles is longer, and so are its blocks, they are cards of
    other stories. Otherwise the text outside all articles is left out.
    """
    kept = set(slots)
    for at in {"", *slots}:
        inner = [f for f in slots if f != at and (not at or f.startswith(at + "/"))]
        size, blocks = slots.get(at, (0, 0))
        inner_size, inner_blocks = (sum(slots[f][i] for f in inner) for i in (0, 1))
        if size > inner_size:
            if size * inner_blocks > 2 * inner_size * blocks:
                kept -= set(inner)
        elif not at:
            kept.discard("")
    return sorted(kept)


class Layout:
    """What extraction knows of a host: its wrapper, the fixed texts of each field, and the story's frames."""

    def __init__(self, known: str | None) -> None:
        read = json.loads(known) if known else {}
        self.wrapper = read.get("wrapper", "").split("\n")
        self.fixed = {(f["field"], f["text"]) for f in read.get("fixed", ())}
        self.frames = story_frames({s["frame"]: (s["size"], s["blocks"]) for s in read.get("slots", ())})
        self.located: dict[tuple, list[int]] = {}

    def main_text(self, page: str | None) -> str:
        """The article's blocks, joined by empty lines."""
        blocks = [(path, text) for path, text, marked in page_blocks(page) if not marked]
        fields, places = fold([path for path, _ in blocks])
        if (shape := tuple(fields)) not in self.located:
            if len(self.located) > 1000:
                self.located.clear()
            self.located[shape] = locate(fields, self.wrapper)
        at = self.located[shape]
        blocks = [b for b, place in zip(blocks, places) if not self.fixed or (at[place], _digest(b[1])) not in self.fixed]
        story = [text for path, text in blocks if _frame(path) in self.frames]
        every = [text for _, text in blocks]
        # A page with most of its text elsewhere is built unlike the others of its host.
        return "\n\n".join(story if 3 * sum(map(len, story)) >= sum(map(len, every)) else every)


PAGES = "host string, page string, shape string, blocks array<struct<place:int,text:string,size:int>>"


def _read_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The fields of each page and the digests of its texts; a page without unmarked text is none."""
    blocks_type = pa.list_(pa.struct([("place", pa.int32()), ("text", pa.string()), ("size", pa.int32())]))
    for b in batches:
        rows = []
        for host, page in zip(b["host"].to_pylist(), b["html"]):
            blocks = [(path, text) for path, text, marked in page_blocks(page.as_py()) if not marked]
            if blocks:
                fields, places = fold([path for path, _ in blocks])
                texts = {(place, _digest(text)): len(text) for place, (_, text) in zip(places, blocks)}
                own = _digest("\n".join(text for _, text in blocks))
                held = [{"place": place, "text": key, "size": n} for (place, key), n in texts.items()]
                rows.append((host, own, "\n".join(fields), held))
        columns = zip(*rows) if rows else [()] * 4
        types = (pa.string(), pa.string(), pa.string(), blocks_type)
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["host", "page", "shape", "blocks"])


def _align_shapes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One wrapper for each run of rows with the same host and salt."""

    def row(key: tuple, fields: list[str]) -> pa.RecordBatch:
        values = [*key, "\n".join(fields)]
        return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(values, (pa.string(), pa.int64(), pa.string()))], ["host", "salt", "shape"])

    key, fields = None, []
    for b in batches:
        for host, salt, shape in zip(*(b[c].to_pylist() for c in ("host", "salt", "shape"))):
            if (host, salt) != key:
                if key:
                    yield row(key, fields)
                key, fields = (host, salt), []
            fields = align(fields, shape.split("\n"))
    if key:
        yield row(key, fields)


def _locate_shapes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for b in batches:
        found = [locate(s.split("\n"), w.split("\n")) for s, w in zip(b["shape"].to_pylist(), b["wrapper"].to_pylist())]
        yield pa.RecordBatch.from_arrays([b["host"], b["shape"], pa.array(found, pa.list_(pa.int32()))], ["host", "shape", "fields"])


def infer_layouts(pages: DataFrame) -> DataFrame:
    """(host, layout) for every host of ``pages`` (host, html) with text; see :class:`Layout`.

    Every different sequence of fields is aligned once, in two rounds and a fixed order, and all
    texts are counted, so the order and number of the pages' files change nothing.
    """
    read = written(pages.select("host", "html").mapInArrow(_read_pages, PAGES), "page-blocks")
    shapes = written(read.select("host", "shape").distinct(), "page-shapes")
    salted = shapes.withColumn("salt", F.pmod(F.xxhash64("shape"), F.lit(64)))
    schema = "host string, salt long, shape string"
    some = salted.repartition("host", "salt").sortWithinPartitions("host", "salt", "shape").select("host", "salt", "shape")
    some = some.mapInArrow(_align_shapes, schema).repartition("host").sortWithinPartitions("host", "salt")
    whole = some.select("host", F.lit(0).cast("long").alias("salt"), "shape").mapInArrow(_align_shapes, schema)
    wrappers = written(whole.select("host", F.col("shape").alias("wrapper")), "page-wrappers")
    located = written(
        shapes.join(wrappers, "host").mapInArrow(_locate_shapes, "host string, shape string, fields array<int>"), "page-fields"
    )

    field = lambda b: F.get("fields", b["place"]).alias("field")
    held = F.array_distinct(F.transform("blocks", lambda b: F.struct(field(b), b["text"].alias("text"), b["size"].alias("size"))))
    placed = read.join(located, ["host", "shape"]).select("host", "page", held.alias("held"))
    texts = placed.select("host", "page", F.inline("held")).groupBy("host", "field", "text").agg(
        F.count("*").alias("n"), F.first("size").alias("size"), (F.min("page") != F.max("page")).alias("shared")
    )
    filled = placed.select("host", F.explode(F.array_distinct("held.field")).alias("field"))
    fields = filled.groupBy("host", "field").agg(F.count("*").alias("field_pages"))
    hosts = read.groupBy("host").agg(F.count("*").alias("host_pages"))
    path = F.get(F.split("wrapper", "\n"), F.col("field"))
    frame = F.array_join(F.regexp_extract_all(path, F.lit(_FRAME)), "/")
    known = fields.join(hosts.join(wrappers, "host"), "host").select("host", "field", "field_pages", "host_pages", frame.alias("frame"))
    least = F.when(F.contains("frame", F.lit("article")), FIXED_IN_ARTICLE * F.col("host_pages")).otherwise(FIXED_SHARE * F.col("field_pages"))
    # Copies of a single page share all their text, so they alone make none of it fixed.
    fixed = (F.col("n") >= FIXED_ON) & F.col("shared") & (F.col("n") > least)
    judged = texts.join(written(known, "page-field-counts"), ["host", "field"]).withColumn("fixed", fixed)
    free = lambda c: F.sum(F.when(F.col("fixed"), 0).otherwise(c)).alias
    slots = judged.groupBy("host", "frame").agg(
        free(F.col("n") * F.col("size"))("size"),
        free(F.col("n"))("blocks"),
        F.collect_list(F.when(F.col("fixed"), F.struct("field", "text"))).alias("fixed"),
    )
    gathered = slots.groupBy("host").agg(
        F.collect_list(F.struct("frame", "size", "blocks")).alias("slots"), F.flatten(F.collect_list("fixed")).alias("fixed")
    )
    return gathered.join(wrappers, "host").select("host", F.to_json(F.struct("wrapper", "slots", "fixed")).alias("layout"))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """page_id, url and ``text`` of every row; text is empty for a null, empty or textless page.

    Pages without a host share a wrapper. ``pages`` needs page_id, url and html; other
    columns are ignored, and repeated rows are kept.
    """
    hosted = pages.select("page_id", "url", "html", split_url(F.col("url"))[0].alias("host"))
    layouts = written(infer_layouts(hosted), "page-layouts")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        read: dict[str | None, Layout] = {}
        for b in batches:
            texts = []
            for page, known in zip(b["html"], b["layout"].to_pylist()):
                if known not in read:
                    if len(read) > 1000:
                        read.clear()
                    read[known] = Layout(known)
                texts.append(read[known].main_text(page.as_py()))
            yield pa.RecordBatch.from_arrays([b["page_id"], b["url"], pa.array(texts, pa.string())], ["page_id", "url", "text"])

    joined = hosted.join(layouts, "host", "left").select(F.col("page_id").cast("long"), "url", "html", "layout")
    return joined.mapInArrow(run, "page_id long, url string, text string")
