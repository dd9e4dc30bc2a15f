"""Main text of web pages.

Furniture is what a page shares with its nearest relative: different pages of a
host are put in order of their URL path, the lines of neighbours are aligned by
their longest common subsequence, and shared lines are template text.

Markup that names the article, or menus, notices and other furniture, is believed.
Authors repeat passages, so in an article a shared line is template text only if
it stands in a part of its own, such as a teaser or a box, that shows nothing new.
"""

from __future__ import annotations

import hashlib
import html
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwash.llm.texts import slices, written
from tripwash.operators.indexing import add_row_index

RUN = 64

_MARKUP = re.compile(r"<!--.*?(?:-->|\Z)|<(/?)([A-Za-z][A-Za-z0-9:-]*)((?:\"[^\"]*\"|'[^']*'|[^>\"'])*)>|<[!?][^>]*>", re.S)
_ATTRIBUTE = re.compile(r"""([^\s/>=]+)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s>]+))?""")
_INLINE = set("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd mark q rp rt ruby s "
              "samp small span strike strong sub sup time tt u var wbr".split())
_VOID = set("area base br col embed hr img input link meta param source track wbr".split())
_RAW = set("script style textarea title noscript template iframe svg".split())
_FURNITURE = set("nav footer aside form button select dialog menu head".split())
_FURNITURE_NAMES = set("ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie "
                       "cookies disqus footer gdpr masthead menu modal nav navbar navigation newsletter notice "
                       "notification popup promo promoted related search share sharing sidebar social sponsor "
                       "sponsored subscribe toolbar widget".split())
# parts that say where furniture stands or what holds it, as in site-footer and comment-list
_PLACE_NAMES = set("area bar block bottom box container content form global inner item items left links list main "
                   "outer page post primary right secondary section site thread top widget wrap wrapper".split())
_FURNITURE_ROLES = set("navigation banner contentinfo complementary search form dialog alert menu".split())

# elements that set a part of an article off from the rest; all but an article need a class or an id for it
_PARTS = set("article div section".split())

# which open elements a start tag ends when their own end tags were left out, and the elements that shield them
_CELLS = {"table", "td", "th", "caption"}
_IN_ROW = {"td", "th", "caption", "colgroup"}
_ENDS = {
    "li": ({"li"}, {"ul", "ol", "menu"} | _CELLS),
    **dict.fromkeys(("dt", "dd"), ({"dt", "dd"}, {"dl"} | _CELLS)),
    **dict.fromkeys(("td", "th"), (_IN_ROW, {"table"})),
    "tr": (_IN_ROW | {"tr"}, {"table"}),
    **dict.fromkeys(("tbody", "thead", "tfoot"), (_IN_ROW | {"tr", "tbody", "thead", "tfoot"}, {"table"})),
    "option": ({"option"}, {"select", "datalist", "optgroup"}),
    "optgroup": ({"option", "optgroup"}, {"select"}),
}
_ENDS_PARAGRAPH = set("address article aside blockquote center dd details dialog dir div dl dt fieldset figcaption figure "
                      "footer form h1 h2 h3 h4 h5 h6 header hgroup hr li main menu nav ol p pre search section summary "
                      "table ul".split())
_IN_HEAD = set("base link meta".split()) | _RAW


class _Open:
    """The open elements around a place in a page, with the positions of each
    name, so that no tag needs a walk over them, and the number of the part that
    each belongs to.  Part 0 is the page."""

    def __init__(self) -> None:
        self.names: list[str] = []
        self.places: dict[str, list[int]] = {}
        self.parts = [0]
        self.outer = [0]  # the part around each part

    def last(self, names: set[str]) -> int:
        return max((self.places[name][-1] for name in names if self.places.get(name)), default=-1)

    def push(self, name: str, attributes: str = "") -> None:
        self.places.setdefault(name, []).append(len(self.names))
        self.names.append(name)
        part = self.parts[-1]
        if name == "h1":
            part = 0  # a headline belongs to the page, even if others have the same
        elif name == "article" or name in _PARTS and any(
                attribute.lower() in ("class", "id") for attribute, _ in _ATTRIBUTE.findall(attributes)):
            self.outer.append(part)
            part = len(self.outer) - 1
        self.parts.append(part)

    def cut(self, size: int) -> None:
        while len(self.names) > size:
            self.places[self.names.pop()].pop()
            self.parts.pop()

    def before_start(self, tag: str) -> None:
        """End what the start of ``tag`` ends without an end tag."""
        if tag not in _IN_HEAD and self.last({"head"}) >= 0:
            self.cut(self.last({"head"}))
        rules = [({"p"}, _CELLS | {"button"})] if tag in _ENDS_PARAGRAPH else []
        for ended, shields in rules + ([_ENDS[tag]] if tag in _ENDS else []):
            while (place := self.last(ended)) > self.last(shields - ended):
                self.cut(place)

    def end(self, tag: str) -> None:
        """End the nearest ``tag`` and all in it; inside a table cell, only
        parts of a table end what stands outside the cell."""
        place = self.last({tag})
        if place > self.last(_CELLS) or tag in _CELLS | {"tr", "tbody", "thead", "tfoot", "body", "html"} and place >= 0:
            self.cut(place)


def _names_furniture(word: str) -> bool:
    """Whether a class or id names furniture: cookie-notice and comment-list
    do, with-sidebar and post-content do not."""
    parts = set(re.split("[_-]+", word.strip("_-")))
    return bool(parts & _FURNITURE_NAMES) and parts <= _FURNITURE_NAMES | _PLACE_NAMES


def _is_furniture(tag: str, attributes: str, in_article: bool) -> bool:
    if tag in _FURNITURE or tag == "header" and not in_article:
        return True
    for name, value in _ATTRIBUTE.findall(attributes):
        name, value = name.lower(), value.strip("\"'").lower()
        if (name == "hidden" or name == "aria-hidden" and value == "true" or name == "role" and value in _FURNITURE_ROLES
                or name == "style" and "display:none" in value.replace(" ", "")
                or name in ("class", "id") and any(map(_names_furniture, value.split()))):
            return tag not in ("html", "body", "article", "main")
    return False


def _extents(parts: list[int], outer: list[int]) -> np.ndarray:
    """For every line the first line of its part and the one after its last,
    parts inside it included."""
    first, end = [len(parts)] * len(outer), [0] * len(outer)
    for line, part in enumerate(parts):
        first[part], end[part] = min(first[part], line), line + 1
    for part in range(len(outer) - 1, 0, -1):  # a part is numbered after the one around it
        around = outer[part]
        first[around], end[around] = min(first[around], first[part]), max(end[around], end[part])
    return np.array([(first[part], end[part]) for part in parts], np.int32).reshape(-1, 2)


def page_blocks(page: str) -> tuple[list[str], list[bool], np.ndarray]:
    """The text blocks outside recognisable furniture, which of them stand
    in an explicit article (or, on a page without one, in a main element), and
    the extent of the part that each stands in."""
    lines: list[str] = []
    places: list[str] = []
    parts: list[int] = []
    block: list[str] = []
    inside = {"article": 0, "main": 0}
    around, skipped, floor = _Open(), "", 0  # a skipped element is the one at position ``floor``
    part = 0  # of the block that is being read

    def close() -> None:
        text = " ".join(html.unescape("".join(block)).split())
        block.clear()
        if text:
            lines.append(text)
            parts.append(part)
            places.append("article" if inside["article"] else "main" if inside["main"] else "body")

    position, end = 0, len(page)
    while position < end:
        markup = _MARKUP.search(page, position)
        text = page[position:markup.start() if markup else end]
        if skipped == "head" and text.strip():
            skipped = ""  # a head holds no text of its own, so the body has begun
            around.cut(floor)
        if not skipped:
            block.append(text)
        if not markup:
            break
        position, tag = markup.end(), (markup[2] or "").lower()
        if not tag:
            continue
        closing = bool(markup[1])
        if tag in _RAW and not closing:  # its content is no markup
            stop = re.compile(rf"</{tag}\s*>", re.I).search(page, position)
            position = stop.end() if stop else end
            continue
        if skipped and tag in ("article", "main") and not closing:
            skipped = ""  # furniture that was never closed ends where the article begins
        if closing:
            around.end(tag)
        else:
            around.before_start(tag)
        if skipped and len(around.names) > floor:
            if not closing and tag not in _VOID and (tag not in _INLINE or tag == skipped):
                around.push(tag)
            continue
        skipped = ""
        if tag == "br":
            block.append(" ")
        elif tag not in _INLINE:
            close()
        if tag in inside:
            inside[tag] = max(0, inside[tag] + (-1 if closing else 1))
        elif not closing and tag not in _VOID and _is_furniture(tag, markup[3], any(inside.values())):
            close()
            skipped, floor = tag, len(around.names)
        if not closing and tag not in _VOID and (tag not in _INLINE or skipped):
            around.push(tag, markup[3])
        part = around.parts[-1]
    close()
    best = next((place for place in ("article", "main") if place in places), None)
    return lines, [place == best for place in places], _extents(parts, around.outer)


def _article_lines(page: str) -> tuple[list[str], np.ndarray | None]:
    """The text blocks that markup leaves, and the extents of their parts if
    they come from an explicit article (or main element)."""
    lines, own, extents = page_blocks(page)
    if not any(own):
        return lines, None
    return [line for line, kept in zip(lines, own) if kept], np.cumsum([0, *own], dtype=np.int32)[extents[own]]


def page_lines(page: str) -> tuple[list[str], bool]:
    """The text blocks that markup leaves, and whether they come from an
    explicit article (or main element)."""
    lines, extents = _article_lines(page)
    return lines, extents is not None


def _row_lengths(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Length of the longest common subsequence of ``a`` and every prefix of
    ``b``, with one machine word per 64 lines of ``b``."""
    where: dict[int, int] = {}
    for k, value in enumerate(b.tolist()):
        where[value] = where.get(value, 0) | 1 << k
    full = (1 << len(b)) - 1
    row = full
    for value in a.tolist():
        hit = row & where.get(value, 0)
        row = (row + hit | row - hit) & full
    bits = np.unpackbits(np.frombuffer((~row & full).to_bytes(len(b) // 8 + 1, "little"), np.uint8), bitorder="little")
    return np.concatenate([[0], np.cumsum(bits[:len(b)])])


def common_lines(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Mask of the lines of ``a`` in a longest common subsequence with ``b``
    (Hirschberg's division, so memory grows with the number of lines)."""
    if not len(a) or not len(b):
        return np.zeros(len(a), bool)
    if len(a) == 1:
        return np.isin(a, b)
    half = len(a) // 2
    front = _row_lengths(a[:half], b)
    back = _row_lengths(a[half:][::-1], b[::-1])[::-1]
    cut = int(np.argmax(front + back))
    return np.concatenate([common_lines(a[:half], b[:cut]), common_lines(a[half:], b[cut:])])


def template_lines(shared: np.ndarray, extents: np.ndarray | None) -> np.ndarray:
    """Which of the lines shared with a relative are template text: all of
    them, but in an article those alone whose whole part is shared.  An article
    that a longer one repeats in full is kept."""
    if extents is None:
        return shared
    if shared.all():
        return np.zeros(len(shared), bool)
    new = np.concatenate([[0], np.cumsum(~shared)])
    return new[extents[:, 0]] == new[extents[:, 1]]


def _pack(lines: list[str]) -> bytes:
    """Lines as compressed bytes; no line holds a line break."""
    data = "\n".join(lines).encode()
    return len(data).to_bytes(8, "little") + pa.compress(data, "zstd", asbytes=True)


def _unpack(packed: bytes) -> list[str]:
    data = pa.decompress(packed[8:], int.from_bytes(packed[:8], "little"), "zstd", asbytes=True)
    return data.decode().split("\n") if data else []


def _path_in_common(a: str, b: str) -> int:
    pairs = zip(a.split("/"), b.split("/"))
    return next((k for k, (x, y) in enumerate(pairs) if x != y), min(a.count("/"), b.count("/")) + 1)


def _fingerprint(text: str, size: int = 8) -> bytes:
    return hashlib.blake2b(text.encode(), digest_size=size).digest()


def main_text(df: DataFrame, key: str = "page_id", url: str = "url", page: str = "html") -> DataFrame:
    """(key, url, text, n_chars) of every page.

    A null or empty page has empty text.  All lines of a page are compared with
    its nearest relative: the different pages of the host stand in order of their
    paths, those with an explicit article (or main element) apart from those
    without, copies counting once, and of its two neighbours the one with more of
    the path in common is taken.  Lines that it shows in the same order are
    template text and are deleted.  A page with an article gives lines of the
    article only, and loses shared ones only where a whole part of it, an inner
    article or a division or section with a class or id, is shared.
    A page without any relative keeps its lines.  Pages without a URL count as one
    host.
    Repeated rows each get their text; an empty table gives no rows.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, page):
            packed, codes, extents, prints = [], [], [], []
            for value in batch.column(page).to_pylist():
                lines, parts = _article_lines(value or "")
                packed.append(_pack(lines))
                codes.append(b"".join(map(_fingerprint, lines)) if lines else None)
                extents.append(None if parts is None else parts.tobytes())
                prints.append(_fingerprint("\n".join(lines), 16) if lines else None)
            yield pa.RecordBatch.from_arrays([batch.column(key), batch.column(url),
                                              *(pa.array(x, pa.binary()) for x in (packed, codes, extents, prints))],
                                             [key, url, "lines", "codes", "extents", "print"])

    def compare(table: pa.Table) -> pa.Table:
        rows = table.sort_by("place").to_pylist()
        codes = [np.frombuffer(row["codes"], np.uint64) for row in rows]
        found = []
        for k, row in enumerate(rows):
            near = [n for n in (k - 1, k + 1) if 0 <= n < len(rows)
                    and (rows[n]["host"], rows[n]["article"]) == (row["host"], row["article"])]
            if near and row["place"] // RUN == row["run"]:
                relative = max(near, key=lambda n: _path_in_common(rows[n]["path"], row["path"]))
                extents = np.frombuffer(row["extents"], np.int32).reshape(-1, 2) if row["article"] else None
                template = template_lines(common_lines(codes[k], codes[relative]), extents)
                if template.any():
                    found.append((row["host"], row["article"], row["print"], template.tobytes()))
        return pa.table([pa.array(x, kind) for x, kind in zip(zip(*found) if found else ([], [], [], []),
                                                              (pa.string(), pa.bool_(), pa.binary(), pa.binary()))],
                        ["host", "article", "print", "template"])

    def show(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "lines"):
            texts = []
            for packed, template in zip(batch.column("lines").to_pylist(), batch.column("template").to_pylist()):
                lines = _unpack(packed)
                texts.append("\n".join(line for line, shared in zip(lines, template or bytes(len(lines))) if not shared))
            yield pa.RecordBatch.from_arrays([batch.column(key), batch.column(url), pa.array(texts, pa.string())],
                                             [key, url, "text"])

    kinds = {name: df.schema[name].dataType.simpleString() for name in (key, url)}
    passed = f"`{key}` {kinds[key]}, `{url}` {kinds[url]}"
    address = F.regexp_replace(F.coalesce(F.lower(F.col(url)), F.lit("")), r"^[a-z]+://|[?#].*$", "")
    pages = written(df.select(key, url, page)
                    .mapInArrow(read, f"{passed}, lines binary, codes binary, extents binary, print binary")
                    .withColumns({"host": F.substring_index(address, "/", 1), "path": address,
                                  "article": F.col("extents").isNotNull()}), "page_lines")
    alike = ["host", "article", "print"]
    different = pages.where(F.col("print").isNotNull()).groupBy(alike).agg(
        F.min("path").alias("path"), F.first("codes").alias("codes"), F.min("extents").alias("extents"))
    ordered = add_row_index(different, ["host", "article", "path", "print"], "place")
    # runs of pages that stand together, each with one more page at either end
    shift = F.explode(F.array_distinct(F.transform(F.array(F.lit(-1), F.lit(0), F.lit(1)),
                                                   lambda x: F.floor((F.col("place") + x) / RUN))))
    # written first, so that the texts need no shuffle where few pages hold template text
    template = written(ordered.withColumn("run", shift).groupBy("run").applyInArrow(
        compare, "host string, article boolean, print binary, template binary"), "page_templates")
    return (pages.join(template, alike, "left").select(key, url, "lines", "template")
            .mapInArrow(show, f"{passed}, text string")
            .withColumn("n_chars", F.length("text").cast("long")))


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The main text of every page."""
    return main_text(spark.read.parquet(f"{sf_dir}/pages.parquet"))
