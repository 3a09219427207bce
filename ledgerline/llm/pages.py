"""Main text of web pages by consensus host paths.

Pages of one host mostly share a template. Each page scores its containers by
the running text they hold and votes for the path of the best one, written as
tags with their classes and with numbers generalised. The votes are counted per
host in Spark, and every page is then extracted again from the containers on
its host's winning path. A page that lacks the path uses its own best container.

Menus, headers, footers, sidebars, notices, adverts, forms, scripts, styles and
reader comments are left out wherever they stand, by tag or by the words of
their class, id or role. Such words also stand on headings and on wrappers of the
whole page; an element is not left out for them when it is a heading or holds
the longest article or most of the running text.

Odd input: a null page gives an empty text; a null or malformed address counts
as one host; broken markup is read as far as it goes, unclosed elements end
with their parent; rows that repeat vote each; an empty table gives an empty result.
"""

from __future__ import annotations

import html
import re
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.operators.skew import broadcast_if_small
from ledgerline.sources.store import materialize

#: Elements that never hold article text.
DROPPED_TAGS = frozenset("""aside audio button canvas dialog embed footer form head header iframe input menu nav noscript
    object script select style svg template textarea title video""".split())
#: Words in a class, id or role that mark something other than the article.
DROPPED_WORDS = frozenset("""ad ads adsense advert advertisement advertising alert banner breadcrumb breadcrumbs comment comments
    complementary contentinfo cookie cookies disqus footer form header masthead menu modal nav navbar navigation newsletter notice
    pagination popup promo promoted related respond share sharing sidebar social sponsor sponsored subscribe toolbar widget""".split())
#: Those of them that mark text which can be longer than the article; it must be all there is to be kept.
LONG_WORDS = frozenset("ad ads adsense advert advertisement advertising comment comments disqus promo promoted respond sponsor sponsored".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: Blocks whose text is mostly headings, links and figures, not running text.
LISTED_TAGS = HEADINGS | frozenset("li dt dd td th caption figcaption".split())
BLOCK_TAGS = frozenset("""address article blockquote body caption center dd details div dl dt fieldset figcaption figure h1 h2 h3 h4 h5 h6
    hr html li main ol p pre section summary table tbody td tfoot th thead tr ul""".split()) | DROPPED_TAGS
VOID_TAGS = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that end when another one of the given kinds begins within the same parent.
ENDED_BY = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th"}, "th": {"td", "th"}}
ARTICLE_WORDS = frozenset("article content entry main post story".split())

_TAG = re.compile(r"""/?([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*+)>""")
_ATTRIBUTE = re.compile(r"""(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_WORD = re.compile(r"[a-z]+")
_SPACE = re.compile(r"\s+")


class _Node:
    """An open or closed element: its tag, place in the page, whether it is left out, its score, and its words that mark other text.

    ``key`` stands for the path from the root, so that deep pages don't hold a long path for every element.
    """

    __slots__ = ("tag", "parent", "label", "key", "number", "block", "out", "score", "marks", "marked")

    def __init__(self, tag: str, parent: _Node | None, label: str, out: bool, score: float, marks: frozenset[str] = frozenset(), number: int = 0):
        self.tag, self.parent, self.label, self.out, self.score, self.marks, self.number = tag, parent, label, out, score, marks, number
        self.key = hash((parent.key, label)) if parent else 0
        self.block = self if parent is None or tag in BLOCK_TAGS else parent.block
        self.marked = bool(marks) or (parent is not None and parent.marked)

    def path(self) -> str:
        """The labels from the root, which hold no spaces, with a space between."""
        return " ".join(reversed([node.label for node in _up(self) if node.parent]))


def _key_of(path: str) -> int:
    key = 0
    for label in path.split(" ") if path else ():
        key = hash((key, label))
    return key


def _up(node: _Node | None) -> Iterator[_Node]:
    while node is not None:
        yield node
        node = node.parent


def _all_up(nodes: Iterable[_Node]) -> list[_Node]:
    """The nodes and all that they stand in, each once, outer ones first."""
    seen = set()
    for node in nodes:
        while node is not None and node not in seen:
            seen.add(node)
            node = node.parent
    return sorted(seen, key=lambda node: node.number)


def _inside(nodes: list[_Node], chosen: Callable[[_Node], bool]) -> set[_Node]:
    """Those of the nodes (outer ones first) that are chosen or stand in one that is."""
    found: set[_Node] = set()
    for node in nodes:
        if node.parent in found or chosen(node):
            found.add(node)
    return found


def _without_marked(blocks: list[tuple[_Node, str]]) -> list[tuple[_Node, str]]:
    """The blocks outside elements whose words mark them as something other than the article."""
    if not any(owner.marked for owner, _ in blocks):
        return blocks
    nodes = _all_up(owner for owner, _ in blocks)
    running, length = dict.fromkeys(nodes, 0), dict.fromkeys(nodes, 0)
    listed = LISTED_TAGS if any(owner.tag not in LISTED_TAGS for owner, _ in blocks) else ()
    for owner, text in blocks:
        running[owner] += 0 if owner.tag in listed else len(text)
        length[owner] += len(text)
    for node in reversed(nodes):
        if node.parent:
            running[node.parent] += running[node]
            length[node.parent] += length[node]
    total = running[nodes[0]]
    # Of articles with equally long text the earlier one counts, and of nested ones the inner one.
    first = {owner: k for k, (owner, _) in reversed(list(enumerate(blocks)))}
    for node in reversed(nodes):
        if node.parent:
            first[node.parent] = min(first.get(node.parent, len(blocks)), first[node])
    articles = [node for node in nodes if node.tag in ("article", "main") and not node.marks]
    around = set(_up(max(articles, key=lambda node: (length[node], -first[node], node.number)))) if articles else set()

    def dropped(node: _Node) -> bool:
        if not node.marks or node.tag in HEADINGS or node.tag in ("html", "body", "article", "main") or node in around:
            return False
        return running[node] < total if node.marks & LONG_WORDS else 2 * running[node] <= total

    drop = _inside(nodes, dropped)
    return [(owner, text) for owner, text in blocks if owner not in drop]


def read_page(page: str) -> list[tuple[_Node, str]]:
    """The text blocks of a page in order, each with its innermost block element; dropped parts are gone."""
    root = _Node("", None, "", False, 0.0)
    node, blocks, text = root, [], []
    owner, at, size, count = root, 0, len(page), 0

    def flush() -> None:
        if text:
            if joined := _SPACE.sub(" ", html.unescape("".join(text))).strip():
                blocks.append((owner, joined))
            text.clear()

    while at < size:
        start = page.find("<", at)
        if start < 0:
            start = size
        if start > at and not node.out:
            text.append(page[at:start])
        if start == size:
            break
        if page.startswith("<!--", start):
            end = page.find("-->", start + 4)
            at = size if end < 0 else end + 3
            continue
        found = _TAG.match(page, start + 1)
        if not found:
            if page[start + 1:start + 2] in ("!", "?", "/"):
                end = page.find(">", start)
                at = size if end < 0 else end + 1
            else:
                if not node.out:
                    text.append("<")
                at = start + 1
            continue
        at, tag = found.end(), found[1].lower()
        if tag in BLOCK_TAGS:
            flush()
        elif tag == "br" and not node.out:
            text.append(" ")
        if page[start + 1] == "/":
            match = node
            while match.parent and match.tag != tag:
                match = match.parent
            if match.parent:
                node = match.parent
        elif tag not in VOID_TAGS:
            if tag in ENDED_BY:
                match = node
                while match.parent and match.tag not in ENDED_BY[tag] and (match.tag not in BLOCK_TAGS or match.tag in ("p",)):
                    match = match.parent
                if match.tag in ENDED_BY[tag]:
                    node = match.parent
            values = [(m[1].lower(), (m[2] or m[3] or m[4] or "").lower()) for m in _ATTRIBUTE.finditer(found[2])]
            words = {w for _, value in values for w in _WORD.findall(value)}
            marks = DROPPED_WORDS & words
            # Phrases within a block are left out at once; what can hold blocks (custom elements too) is judged with all its text.
            out = node.out or tag in DROPPED_TAGS or bool(marks and tag not in BLOCK_TAGS and "-" not in tag)
            classes = sorted(re.sub(r"\d+", "#", c) for k, value in values if k == "class" for c in value.split())
            bonus = 2.0 if tag in ("article", "main") or not ARTICLE_WORDS.isdisjoint(words) else 1.0
            count += 1
            node = _Node(tag, node, ".".join((tag, *classes)), out, bonus, marks, count)
            if tag in ("script", "style", "textarea", "title"):
                end = re.compile(f"</{tag}", re.I).search(page, at)
                at = end.start() if end else size
        owner = node.block
    flush()
    return _without_marked(blocks)


def _best(blocks: list[tuple[_Node, str]]) -> _Node | None:
    """The container with most running text directly in it, counting half of what lies one level deeper.

    Within an article, or else a main element, it is that whole element: other parts are already gone.
    """
    sums: dict[int, list] = {}
    for owner, text in blocks:
        holder = owner.parent if owner.tag in ("p", "h1", "h2", "h3", "h4", "h5", "h6", "li", "pre", "blockquote") and owner.parent else owner
        holder = holder.block
        for share in (1.0, 0.5):
            if holder is None:
                break
            sums.setdefault(id(holder), [holder, 0.0])[1] += share * len(text) * max(holder.score, 0.5)
            holder = holder.parent
    if not sums:
        return None
    best = max(sums.values(), key=lambda x: x[1])[0]
    around = list(_up(best))
    return next((node for tag in ("article", "main") for node in reversed(around) if node.tag == tag), best)


def _texts_within(blocks: list[tuple[_Node, str]], key: int) -> list[str]:
    """The blocks inside elements on one path."""
    inside = _inside(_all_up(owner for owner, _ in blocks), lambda node: node.key == key)
    return [text for owner, text in blocks if owner in inside]


def main_text(page: str | None, path: str | None) -> str:
    """The page's text from the containers on ``path``, or from its own best container."""
    blocks = read_page(page or "")
    chosen = _texts_within(blocks, _key_of(path)) if path else []
    if not chosen and (best := _best(blocks)):
        chosen = _texts_within(blocks, best.key)
    return "\n".join(chosen)


def _votes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        best = [_best(read_page(page.as_py() or "")) for page in batch.column("html")]
        yield pa.RecordBatch.from_arrays([batch.column("_host"), pa.array([b and b.path() for b in best], pa.string())], names=["_host", "_path"])


def extract_main_text(pages: DataFrame) -> DataFrame:
    """page_id, url and the main text of every page."""
    hosted = pages.select("page_id", "url", "html", F.coalesce(
        F.lower(F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1)), F.lit("")).alias("_host"))
    votes = hosted.select("_host", "html").mapInArrow(_votes, "_host string, _path string").where("_path IS NOT NULL")
    paths = materialize(votes.groupBy("_host", "_path").count().groupBy("_host")
                        .agg(F.max_by("_path", F.struct("count", "_path")).alias("_path")), "host_paths")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(page.as_py(), path.as_py()) for page, path in zip(batch.column("html"), batch.column("_path"))]
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())],
                                             names=["page_id", "url", "text"])

    return (hosted.join(broadcast_if_small(paths, 500_000), "_host", "left").select("page_id", "url", "html", "_path")
            .mapInArrow(run, "page_id long, url string, text string"))
