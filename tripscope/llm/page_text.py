"""Main text of web pages by deducing the template that pages of a host share.

A page is read as tokens: tags, and stretches of text, each with the element
around it.  The tokens that most pages of a host have exactly once are the
frame of its template.  Every text is told apart by the frame tokens before
and after it: a text that most pages have at the same place is part of the
template, also where a page lacks or repeats it, and the same text at another
place is not.  What a page has besides are slots.  The slots of the article are
its text; those of menus, footers, adverts, forms and the like are not.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripscope.llm.tables import saved

TOKEN = re.compile(
    r"<!--(?:-?>|.*?(?:--!?>|\Z))"
    r"|<(script|style|noscript|template|textarea|svg)\b.*?(?:</\1\s*>|\Z)"
    r"|</?[a-z](?>=\s*\"[^\"]*\"|=\s*'[^']*'|[^>])*+(?:>|\Z)"  # only a quote after = hides a >
    r"|<(?:[!?]|/[^a-z])[^>]*(?:>|\Z)"
    r"|[^<]+|<",
    re.S | re.I,
)
TAG = re.compile(r"<(/?)([a-z][a-z0-9:-]*)", re.I)
NAMES = re.compile(r"\s(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)

#: Elements that never hold article text.
APART = frozenset("head nav footer aside form button select iframe object dialog menu".split())
#: Names, as a class, id or role, of such parts.
APART_NAMES = frozenset(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments consent contentinfo cookie cookies "
    "disclaimer footer header masthead menu modal nav navbar navigation newsletter notice popup promo related share sharing "
    "sidebar social sponsor sponsored subscribe".split()
)
#: Words that a name of such a part may have besides, as in ``site-footer``; with any other word it names something else.
PLACE_NAMES = frozenset(
    "area bar block bottom box buttons container global inner item items left links list main page posts primary reader right "
    "secondary section site sticky top user widget wrapper".split()
)
#: Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Elements that stand within a line of text; all others begin a new block.
INLINE = frozenset(
    "a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span strike "
    "strong sub sup time tt u var wbr".split()
)
#: Elements whose end tag may be missing; the next of them ends one.
OPEN_ENDED = frozenset("p li dt dd tr td th option".split())
MAIN = ("article", "main")

LEAST_PAGES = 2
SHARE_OF_PAGES = 0.8


def names_apart(name: str) -> bool:
    """Whether a whole class, id or role names a part that is not the article."""
    words = re.split("[-_]+", name)
    return not APART_NAMES.isdisjoint(words) and all(w in APART_NAMES or w in PLACE_NAMES for w in words)


def set_apart(name: str, tag: str, in_main: bool) -> bool:
    """Whether an element with this start tag holds something other than the article."""
    if name in APART or (name == "header" and not in_main):
        return True
    if name in ("html", "body", *MAIN) and not in_main or re.fullmatch("h[1-6]", name):
        return False
    return any(map(names_apart, " ".join(a or b or c for a, b, c in NAMES.findall(tag)).lower().split()))


def other_articles(page: str) -> frozenset[int]:
    """Where the start tags of articles besides the longest are, such as teasers of other stories.

    Articles inside another one are parts of it.
    """
    found, begin, depth = [], 0, 0
    if page.lower().count("<article") > 1:
        for token in TOKEN.finditer(page):
            tag = None if token[1] else TAG.match(token[0])
            if tag and tag[2].lower() == "article":
                if not tag[1]:
                    begin, depth = token.start() if depth == 0 else begin, depth + 1
                elif depth:
                    depth -= 1
                    if depth == 0:
                        found.append((shown_length(page[begin : token.start()]), -begin))
        if depth:
            found.append((shown_length(page[begin:]), -begin))
    return frozenset(-at for _, at in sorted(found)[:-1])


def shown_length(part: str) -> int:
    """Characters of text in a part of a page."""
    return sum(len(t[0].strip()) for t in TOKEN.finditer(part) if not t[1] and not t[0].startswith("<"))


def elements(page: str) -> Iterator[tuple[str, str, str, bool, bool]]:
    """The tokens of a page: kind (``tag`` or ``text``), element, source, whether it is apart, whether it is in the article."""
    inside, depth, apart, main = "", 0, "", 0
    others = other_articles(page)
    for found in TOKEN.finditer(page):
        token = found[0]
        if token.startswith("<!--") or found[1]:
            continue
        tag = TAG.match(token)
        if tag is None:
            if len(token) == 1 or token[0] != "<":
                yield "text", inside, token, bool(apart), main > 0
            continue
        name, ends = tag[2].lower(), bool(tag[1])
        if apart:
            if apart in OPEN_ENDED and (name in OPEN_ENDED or name not in INLINE) and (not ends or name != apart):
                apart, depth = "", 0  # the next block ends an element that was left open
            elif name == apart:
                depth += -1 if ends else 1
                if depth == 0:
                    apart = ""
                    yield "tag", name, token, True, main > 0
                    continue
        if not apart and not ends and name not in VOID and (found.start() in others or set_apart(name, token, main > 0)):
            apart, depth = name, 1
        if name in MAIN and not apart:
            main = max(0, main - 1) if ends else main + 1
        if name not in INLINE:
            inside = f"/{name}" if ends else name
        yield "tag", name, token, bool(apart), main > 0


def token_key(kind: str, inside: str, token: str, apart: bool) -> int:
    """A signed 64-bit name of a token with the element around it; odd for text that is not apart."""
    name = xxhash.xxh3_64_intdigest(f"{kind} {inside} {' '.join(token.split())}") - (1 << 63)
    return name | 1 if kind == "text" and not apart else name & ~1


def places(tokens: list[int], frame: frozenset[int]) -> Iterator[tuple[int, ...]]:
    """For each token that is text, its names with the frame token before it and with the one after it.

    Either is enough to know a place by, since a page may lack the other.  A
    frame token that a page repeats frames nothing there.
    """
    counts = Counter(t for t in tokens if t in frame)
    after, following = [], 0
    for token in reversed(tokens):
        after.append(following)
        if counts[token] == 1:
            following = token
    before = 0
    for token, following in zip(tokens, reversed(after)):
        if token & 1:
            yield tuple(xxhash.xxh3_64_intdigest(x) - (1 << 63) for x in (f"{before} {token} -", f"- {token} {following}"))
        else:
            yield ()
        if counts[token] == 1:
            before = token


def _outlines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A digest of the text that each page shows, and the page's tokens outside its article."""
    for batch in batches:
        rows = []
        for host, page in zip(*(c.to_pylist() for c in batch.columns)):
            shown, tokens = xxhash.xxh3_64(), []
            for kind, inside, token, apart, in_main in elements(page or ""):
                if token.isspace():
                    continue
                if kind == "text" and not apart:
                    shown.update(f"{' '.join(token.split())}\n")
                if not in_main:
                    tokens.append(token_key(kind, inside, token, apart))
            if tokens:
                rows.append((host, shown.intdigest() - (1 << 63), np.array(tokens, np.int64).tobytes()))
        columns = [pa.array([r[i] for r in rows], t) for i, t in enumerate((pa.string(), pa.int64(), pa.binary()))]
        yield pa.RecordBatch.from_arrays(columns, names=["host", "shown", "tokens"])


def _part_sums(named: Iterator[tuple[str, Iterable[int]]]) -> pa.RecordBatch:
    """How many pages have each name, by host; the name 0 counts the pages."""
    sums: Counter[tuple[str, int]] = Counter()
    for host, names in named:
        sums.update((host, name) for name in names)
        sums[host, 0] += 1
    columns = [pa.array([k[0] for k in sums], pa.string()), pa.array([k[1] for k in sums], pa.int64()), pa.array(sums.values(), pa.int64())]
    return pa.RecordBatch.from_arrays(columns, names=["host", "name", "pages"])


def _single_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Part sums of the pages that have a token exactly once."""
    for batch in batches:
        pages = zip(*(c.to_pylist() for c in batch.columns))
        yield _part_sums((host, [t for t, n in Counter(np.frombuffer(tokens, np.int64).tolist()).items() if n == 1]) for host, tokens in pages)


def _placed_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Part sums of the pages that have a text at a place."""
    for batch in batches:
        pages = zip(*(c.to_pylist() for c in batch.columns))
        yield _part_sums(
            (host, {name for place in places(np.frombuffer(tokens, np.int64).tolist(), frozenset(frame)) for name in place})
            for host, tokens, frame in pages
        )


def different_pages(pages: DataFrame) -> DataFrame:
    """``host, shown, tokens``: one outline for all pages of a host that show the same text.

    Copies of an article would otherwise make its text look like a template.
    """
    outlines = pages.select("host", "html").mapInArrow(_outlines, "host string, shown long, tokens binary")
    return saved(outlines.groupBy("host", "shown").agg(F.min("tokens").alias("tokens")), "page-outlines")


def _common(parts: DataFrame, kind: str) -> DataFrame:
    """``host`` and, in column ``kind``, the names that at least 2 different pages and 80% of the host's have."""
    names = parts.groupBy("host", "name").agg(F.sum("pages").alias("pages")).where(F.col("pages") >= LEAST_PAGES)
    names = saved(names, f"page-{kind}-names")
    hosts = names.where("name = 0").select("host", F.col("pages").alias("host_pages"))
    common = names.where("name <> 0").join(hosts, "host").where(F.col("pages") >= F.col("host_pages") * SHARE_OF_PAGES)
    return saved(common.groupBy("host").agg(F.collect_list("name").alias(kind)), f"page-{kind}")


def templates(pages: DataFrame) -> DataFrame:
    """``host, frame, template``: each host's frame tokens, and the texts of its template by their places.

    ``pages`` has ``host`` and ``html``.  The share of pages asked for bounds
    both by little more than the tokens of an average page.
    """
    schema = "host string, name long, pages long"
    outlines = different_pages(pages).select("host", "tokens")
    frames = _common(outlines.mapInArrow(_single_tokens, schema), "frame")
    texts = _common(outlines.join(frames, "host").select("host", "tokens", "frame").mapInArrow(_placed_texts, schema), "template")
    return saved(frames.join(texts, "host"), "page-templates")  # small enough as a file to be sent to all pages


def main_text(page: str, frame: frozenset[int], template: frozenset[int]) -> str:
    """The blocks of the article, one a line.

    A page that marks its article has all of its text there; on others, text that belongs to the template is left out.
    """
    found = list(elements(page))
    has_main = any(in_main for *_, in_main in found)
    shared: set[int] = set()
    if template and not has_main:
        at = [i for i, e in enumerate(found) if not e[2].isspace()]
        placed = places([token_key(*found[i][:4]) for i in at], frame)
        shared = {i for i, place in zip(at, placed) if not template.isdisjoint(place)}
    blocks, block = [], []
    for i, (kind, inside, token, apart, in_main) in enumerate(found):
        if kind == "tag":
            if inside not in INLINE:
                blocks.append("".join(block))
                block = []
            elif inside == "br":
                block.append(" ")
        elif not apart and (in_main or not has_main) and i not in shared:
            block.append(html.unescape(token))
    blocks.append("".join(block))
    return "\n".join(b for b in (" ".join(b.split()) for b in blocks) if b)


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    known: dict[str, tuple[frozenset[int], frozenset[int]]] = {}
    for batch in batches:
        page_ids, urls, hosts, pages, frames, found = batch.columns
        texts = []
        for i, (host, page) in enumerate(zip(hosts.to_pylist(), pages.to_pylist())):
            if host not in known:
                if len(known) > 1000:
                    known.clear()
                known[host] = frozenset(frames[i].as_py() or ()), frozenset(found[i].as_py() or ())
            texts.append(main_text(page or "", *known[host]))
        yield pa.RecordBatch.from_arrays([page_ids, urls, pa.array(texts, pa.string())], names=["page_id", "url", "text"])


def host_of(url: Column) -> Column:
    """The host and port of a URL in lower case; empty if there is none."""
    return F.coalesce(F.regexp_extract(F.lower(url), "^[a-z][a-z0-9+.-]*://([^/?#]*)", 1), F.lit(""))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``page_id, url, text, n_chars`` for every page.

    Pages without a host share one template.  A page that is null, empty or
    without article text gives the empty string; repeated pages each give a row.
    """
    pages = pages.select("page_id", "url", host_of(F.col("url")).alias("host"), "html")
    joined = pages.join(templates(pages), "host", "left").select("page_id", "url", "host", "html", "frame", "template")
    texts = joined.mapInArrow(_extract, joined.select("page_id", "url", F.lit("").alias("text")).schema)
    return texts.withColumn("n_chars", F.length("text").cast("long"))
