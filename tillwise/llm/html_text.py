"""Main text of web pages, by differencing each page against its nearest neighbour by URL.

Pages are parsed into text lines (one per block element) and sorted by host
and URL path. A page is compared with the nearest page of other content before
or after it in that order, on the same host, whose path shares the longest
prefix with its own. Their lines are aligned by longest common subsequence;
shared lines are the site's template.

Markup adds what a comparison cannot know: menus and notices that differ from
page to page are recognised by their element or class and always dropped, and
text inside an ``<article>`` or ``<main>`` element is kept even if another
page repeats it, since articles may quote each other. Reader comments are no
articles, whichever element holds them.

End tags that HTML allows to leave out are implied, so a marked paragraph ends
where the next one begins. Inside an article only containers can be marked.

Defined results: null or empty html gives empty text; a page whose host
has no other content has nothing to compare with and keeps its unmarked lines;
copies of a page are compared with the same neighbours; broken or unclosed markup is read as
far as it goes.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Iterator
from html.parser import HTMLParser
from os.path import commonprefix

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.llm.columns import stored

# Elements that never hold main text; the second set only outside an article.
DROPPED = frozenset(("script style noscript template head nav aside footer form button select textarea "
                     "iframe svg object dialog").split())
DROPPED_OUTSIDE = frozenset({"header"})
# Words in class or role that mark menus, adverts, notices and reader comments.
MARKED = frozenset(("ad ads advert adverts advertisement banner sponsor sponsored promo cookie cookies consent "
                    "notice sidebar menu nav navbar navigation breadcrumb breadcrumbs comment comments respond "
                    "disqus share sharing social related newsletter subscribe popup modal footer").split())
# In an article only these can be marked: a heading or a phrase about sharing is text.
CONTAINERS = frozenset("div section p ul ol dl table figure".split())
# Elements that begin a text line of their own; all others, unknown ones too, run on within their line.
BLOCKS = frozenset(("address article aside blockquote body br caption center dd details dialog dir div dl dt fieldset "
                    "figcaption figure footer form h1 h2 h3 h4 h5 h6 head header hgroup hr html legend li main menu "
                    "nav ol optgroup option p pre search section summary table tbody td tfoot th thead title tr ul").split())
# Elements whose end tag may be left out: what their start closes, and what keeps an outer one open.
_AFTER_P = frozenset(("address article aside blockquote center details dialog dir div dl fieldset figcaption figure "
                      "footer form h1 h2 h3 h4 h5 h6 header hgroup hr main menu nav ol p pre search section table "
                      "ul").split())
_ROWS = frozenset("thead tbody tfoot".split())
IMPLIED_ENDS = {
    "li": (frozenset({"li"}), frozenset({"ul", "ol", "menu"})),
    **dict.fromkeys(("dt", "dd"), (frozenset({"dt", "dd"}), frozenset({"dl"}))),
    **dict.fromkeys(("td", "th"), (frozenset({"td", "th"}), frozenset({"table"}))),
    "tr": (frozenset({"tr"}), frozenset({"table"})),
    **dict.fromkeys(_ROWS, (_ROWS, frozenset({"table"}))),
}
IN_HEAD = frozenset("title meta link style script base noscript template".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
RANGE_BYTES = 8 << 20  # pages compared as one stream
MOST_RANGES = 20_000  # larger tables get larger ranges, since the driver lists their edges
ARTICLE = frozenset({"article", "main"})
COMMENT = re.compile(r"(?:^|\s)(?:div-)?comments?(?:-(?:body|list|area|content|\d+))?(?:\s|$)")


class _Lines(HTMLParser):
    """Collects text lines and whether each lies in an article."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, bool, bool, bool]] = []  # tag, text is dropped, inside an article, a comment
        self.lines: list[tuple[str, bool]] = []
        self.text: list[str] = []

    def _state(self) -> tuple[bool, bool, bool]:
        return self.open[-1][1:] if self.open else (False, False, False)

    def flush(self) -> None:
        line = " ".join("".join(self.text).split())
        self.text.clear()
        if line:
            self.lines.append((line, self._state()[1]))

    def _close(self, tags: frozenset, within: frozenset = frozenset()) -> None:
        """Close the innermost open element of ``tags``, unless one of ``within`` was opened after it."""
        for i in range(len(self.open) - 1, -1, -1):
            if self.open[i][0] in tags:
                del self.open[i:]
                return
            if self.open[i][0] in within:
                return

    def _imply_ends(self, tag: str) -> None:
        """Close elements whose end tag was left out before ``tag``."""
        if tag not in IN_HEAD and any(e[0] == "head" for e in self.open[:2]):
            self._close(frozenset({"head"}))
        if tag in _AFTER_P or tag in IMPLIED_ENDS:
            self._close(frozenset({"p"}), BLOCKS - {"p"})
        if tag in IMPLIED_ENDS:
            self._close(*IMPLIED_ENDS[tag])

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag in BLOCKS:
            self.flush()
        self._imply_ends(tag)
        if tag in VOID:
            return
        dropped, inside, comment = self._state()
        found = dict(attrs)
        named = f"{found.get('class') or ''} {found.get('role') or ''}".lower()
        # An id names what a heading is about, but on a container also what it holds.
        named_or_id = f"{named} {found.get('id') or ''}".lower() if tag in CONTAINERS else named
        comment = comment or (tag not in ("html", "body", "main") and bool(COMMENT.search(named_or_id)))
        if tag in ARTICLE and not inside and not comment:
            dropped, inside = False, True  # an unclosed menu before it doesn't swallow the article
        dropped = dropped or comment or tag in DROPPED or (tag in DROPPED_OUTSIDE and not inside) or (
            (tag in CONTAINERS if inside else tag not in ARTICLE and tag not in ("html", "body"))
            and not MARKED.isdisjoint(re.split(r"[^a-z]+", named)))
        self.open.append((tag, dropped, inside, comment))

    def handle_startendtag(self, tag: str, attrs: list) -> None:
        if tag in BLOCKS:
            self.flush()

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCKS:
            self.flush()
        # The end of a phrase doesn't end the block around it.
        self._close(frozenset({tag}), frozenset() if tag in BLOCKS or tag in DROPPED else BLOCKS)

    def handle_data(self, data: str) -> None:
        if not self._state()[0]:
            self.text.append(data)


def page_lines(html: str | None) -> list[tuple[str, bool]]:
    """Text lines of a page in order, each with whether it lies in an article."""
    parser = _Lines()
    parser.feed(html or "")
    parser.close()
    parser.flush()
    return parser.lines


def shared_lines(own: list[str], other: list[str]) -> set[int]:
    """Indexes of ``own`` in a longest common subsequence with ``other``.

    Matching positions are listed with the other page's descending, so a
    strictly increasing run of them is a common subsequence.
    """
    start = 0
    while start < min(len(own), len(other)) and own[start] == other[start]:
        start += 1
    places = defaultdict(list)
    for j in range(len(other) - 1, start - 1, -1):
        places[other[j]].append(j)
    ends: list[int] = []
    chains: list[tuple] = []
    for i in range(start, len(own)):
        for j in places.get(own[i], ()):
            k = bisect_left(ends, j)
            chain = (i, chains[k - 1] if k else None)
            if k == len(ends):
                ends.append(j)
                chains.append(chain)
            else:
                ends[k], chains[k] = j, chain
    result, link = set(range(start)), chains[-1] if chains else None
    while link:
        result.add(link[0])
        link = link[1]
    return result


def main_text(lines: list[dict], neighbour: list[dict] | None) -> str:
    """The page's lines without template; ``neighbour`` holds the nearest other page's lines."""
    own = [x["text"] for x in lines]
    shared = shared_lines(own, [x["text"] for x in neighbour]) if neighbour else set()
    return " ".join(x["text"] for i, x in enumerate(lines) if x["article"] or i not in shared)


def _nearest(page: tuple, before: tuple | None, after: tuple | None) -> list[dict] | None:
    """Lines of the neighbour (host, path, lines) whose path is most like the page's."""
    others = [o for o in (before, after) if o and o[0] == page[0]]
    return max(others, key=lambda o: len(commonprefix([o[1], page[1]])))[2] if others else None


def _digest(host: str, lines: list) -> int:
    """Equal for pages of one host with equal lines."""
    return xxhash.xxh64_intdigest(repr((host, lines)).encode("utf-8", "surrogatepass")) - (1 << 63)


KEY = ["host", "path", "digest", "tie"]  # the order of pages; copies at one URL lie together


def page_ranges(keys: DataFrame, n_ranges: int) -> tuple[list[tuple], dict[tuple, list[int]]]:
    """The first key of every range of pages, and the ranges that need a page beyond their edge.

    Those are, for each range, the nearest pages before and after it that differ from its outermost ones.
    """
    def ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = second = last = previous = None  # second: first of other content; previous: last of other content
        for batch in batches:
            for key in zip(*(c.to_pylist() for c in batch.columns)):
                first = first or key
                if last and key[2] != last[2]:
                    second, previous = second or key, last
                last = key
        if first:
            found = [dict(zip(KEY, k)) if k else None for k in (first, second, previous, last)]
            yield pa.RecordBatch.from_arrays([pa.array([x], key_type) for x in found],
                                             ["first", "second", "previous", "last"])

    key_type = pa.struct([("host", pa.string()), ("path", pa.string()), ("digest", pa.int64()), ("tie", pa.int64())])
    struct = "struct<host:string, path:string, digest:long, tie:long>"
    rows = (keys.repartitionByRange(n_ranges, *KEY).sortWithinPartitions(*KEY)
            .mapInArrow(ends, f"first {struct}, second {struct}, previous {struct}, last {struct}").collect())
    ranges = sorted(tuple(tuple(k) if k else None for k in r) for r in rows)
    needed: dict[tuple, list[int]] = {}

    def give(order: Iterator[int], outer: int, inner: int) -> None:
        """Walk the ranges, keeping the latest page and the latest one of other content."""
        latest = other = None
        for i in order:
            near = ranges[i][outer]
            wanted = other if latest and latest[2] == near[2] else latest
            if wanted and wanted[0] == near[0]:
                needed.setdefault(wanted, []).append(i)
            latest, other = ranges[i][3 - outer], ranges[i][3 - inner] or wanted

    give(range(len(ranges)), 0, 1)
    give(reversed(range(len(ranges))), 3, 2)
    return [r[0] for r in ranges], needed


def extract_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, main ``text`` and its length ``n_chars`` of every page.

    A first pass finds even ranges of host and path, so a large host spreads
    over many tasks, and the pages that are neighbours across their edges. Only
    the parsed lines are shuffled, once; neighbours are read as a stream.
    """
    line_type = pa.list_(pa.struct([("text", pa.string()), ("article", pa.bool_())]))
    url = F.coalesce("url", F.lit(""))
    named = pages.select(
        F.lower(F.regexp_extract(url, r"^[^:/?#]+://([^/?#]*)", 1)).alias("host"),
        F.regexp_extract(url, r"^(?:[^:/?#]+://[^/?#]*)?([^?#]*)", 1).alias("path"),
        F.coalesce("page_id", F.lit(0)).cast("long").alias("tie"), "page_id", "url", "html")

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [_digest(host.as_py(), page_lines(html.as_py())) for host, html in zip(batch[0], batch["html"])]
            yield pa.RecordBatch.from_arrays([batch[0], batch[1], pa.array(found, pa.int64()), batch[2]], KEY)

    keys = stored(named.mapInArrow(digests, "host string, path string, digest long, tie long"), "page_keys")
    n_bytes = pages.agg(F.sum(F.octet_length("html"))).first()[0] or 0
    starts, needed = page_ranges(keys, min(MOST_RANGES, 1 + n_bytes // RANGE_BYTES))

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(i, 500) for b in batches for i in range(0, b.num_rows, 500)):
            out = []
            for host, path, tie, page_id, url, html in zip(*(c.to_pylist() for c in batch.columns)):
                lines = page_lines(html)
                key = (host, path, _digest(host, lines), tie)
                lines = [{"text": t, "article": a} for t, a in lines]
                own = bisect_right(starts, key) - 1
                out += [(r, r == own, *key, page_id, url, lines) for r in {own, *needed.get(key, ())}]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), types)], names)

    types = [pa.int32(), pa.bool_(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.int64(), pa.string(), line_type]
    names = ["range", "own", *KEY, "page_id", "url", "lines"]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def runs() -> Iterator[tuple]:
            """Range and digest, lines, and (own, path, page_id, url) of neighbouring pages with equal content."""
            run = None
            for batch in batches:
                for start in range(0, batch.num_rows, 64):
                    for r in batch.slice(start, 64).to_pylist():
                        if not run or run[0] != (r["range"], r["digest"]):
                            if run:
                                yield run
                            run = ((r["range"], r["digest"]), r["host"], r["lines"], [])
                        run[3].append((r["own"], r["path"], r["page_id"], r["url"]))
            if run:
                yield run
            yield None

        before, run, out = None, None, []
        for after in runs():
            if run:
                (within, _), host, lines, copies = run
                earlier = (before[1], before[3][-1][1], before[2]) if before and before[0][0] == within else None
                later = (after[1], after[3][0][1], after[2]) if after and after[0][0] == within else None
                texts: dict[int, str] = {}
                for own, path, page_id, url in copies:
                    if own:
                        other = _nearest((host, path), earlier, later)
                        if id(other) not in texts:
                            texts[id(other)] = main_text(lines, other)
                        text = texts[id(other)]
                        out.append((page_id, url, text, len(text)))
                    if len(out) == 256:
                        yield _texts(out)
                        out = []
            before, run = run, after
        if out:
            yield _texts(out)

    return (named.mapInArrow(parse, "range int, own boolean, host string, path string, digest long, tie long, "
                             "page_id long, url string, lines array<struct<text:string, article:boolean>>")
            .repartition("range").sortWithinPartitions("range", *KEY)
            .mapInArrow(compare, "page_id long, url string, text string, n_chars long"))


def _texts(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.string(), pa.string(), pa.int64()))],
        ["page_id", "url", "text", "n_chars"])
