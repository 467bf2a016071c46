"""Take the main text out of web pages by rules over blocks, in two passes.

A page is cut into blocks, the texts between block-level tags.  The first pass
decides what it can: menus, adverts, comments and the like say what they are
by their tags or class names; elsewhere many links speak against a block, and
length and stop words for it.  The second pass gives blocks that are too short
to tell the label of the nearest decided block, counted in tags between them.

Where a page declares its article, what stands in it is text unless it is
marked as something else, so poems, lists and single words stay.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from starloom.llm.common import map_batches, text_of

# Comments, elements whose content is never markup, and tags.  A quote only opens a value after "=".
_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)
      | <(?P<raw>script|style|textarea|title|iframe|xmp)\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)
      | <(?P<end>/?)(?P<tag>[a-z][^\s/>]*)(?P<attributes>(?:[^>=]++|=\s*+(?:"[^"]*"|'[^']*')?+)*+)(?:>|\Z)
      | <[!?/][^>]*(?:>|\Z)""", re.S | re.I | re.X)
_ATTRIBUTE = re.compile(r"""\b(class|id|role|itemprop)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

#: Tags that end a block.
BLOCKS = frozenset("""
    address article aside blockquote body button caption center dd details dialog dir div dl dt fieldset figcaption
    figure footer form h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav noscript object ol option p pre
    search section select summary svg table tbody td template tfoot th thead tr ul video""".split())
#: Tags of parts that are no article.
NO_ARTICLE = frozenset("""
    aside button dialog footer form head header menu nav noscript object option search select svg template
    video""".split())
#: Words in class names, ids and roles of such parts.
NO_ARTICLE_WORDS = frozenset("""
    ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs byline comment comments complementary
    consent contentinfo cookie cookies copyright dialog discussion disqus footer form gdpr login masthead menu modal
    nav navbar navigation newsletter notice pagination popup promo promoted recommended related replies reply respond
    search share sharing sidebar signup social sponsor sponsored subscribe tags toolbar widget""".split())
_COMMENT_HEADING = re.compile(
    r"(?:\d+\s+)?(?:reader\s+)?(?:comments?|kommentare?|comentarios?|commentaires?)"
    r"\s*(?:\(?\d*\)?|closed)\s*:?", re.I)
#: The commonest words of English, German, French and Spanish.
STOP_WORDS = {
    "en": frozenset("""the of and to in a is that it was for on are with as be this have from or by not but at they
        we you his her which an were will their has can all there""".split()),
    "de": frozenset("""der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als auch es an
        er so dass werden aus bei sie nach sind wir oder war""".split()),
    "fr": frozenset("""de la le et les des en un une du que est pour qui dans par sur pas au plus avec ce il sont
        se ne ou son aux elle nous cette mais""".split()),
    "es": frozenset("""de la que el en y a los del se las por un para con no una su al lo como más pero sus le ya
        es fue este son entre cuando""".split()),
}
#: Blocks with at least this share of characters in links are menus or link lists.
MANY_LINKS = 0.5
#: Blocks below this many characters are too short to tell.
SHORT = 70
#: From the first share of stop words on a block is text; below the second it is none.
DENSE, SPARSE = 0.3, 0.15
#: Closing tags that HTML lets authors leave out: an opening tag ends these open elements, up to the given parents.
_ENDS = {
    "li": ({"li"}, {"ul", "ol", "menu", "dir"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
    "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}), "tr": ({"tr"}, {"table"}),
    "option": ({"option"}, {"select"}), "body": ({"head"}, set()),
}
#: Marks inside so many others add nothing.
DEEPEST = 16


@dataclass
class _Mark:
    """An element that says it is no article; void if it turns out to wrap the page's main part."""

    tag: str
    void: bool = False


@dataclass
class _Element:
    tag: str
    marks: tuple[_Mark, ...] = ()
    article: int = 0
    main: bool = False
    in_link: bool = False


@dataclass
class Block:
    """The text of one block and what its surroundings say about it."""

    text: str
    linked: int
    place: int
    heading: bool
    article: int
    main: bool
    marks: tuple[_Mark, ...] = field(repr=False, default=())


def _names(attributes: str) -> tuple[set[str], bool]:
    """Words of class, id and role, and whether they declare the main part."""
    words: set[str] = set()
    main = False
    for kind, *values in _ATTRIBUTE.findall(attributes):
        value = "".join(values)
        main |= (kind.lower(), value.lower()) in (("role", "main"), ("itemprop", "articlebody"))
        for name in value.split():
            parts = [w.lower() for w in _WORDS.findall(name)]
            if parts and parts[0] not in ("has", "with", "no", "without"):
                words.update(parts)
    return words, main


def blocks_of(page: str) -> list[Block]:
    """All blocks of a page that have text, in page order."""
    blocks: list[Block] = []
    root = _Element("")
    open_ = [root]
    count: Counter[str] = Counter()
    pieces: list[str] = []
    linked: list[str] = []
    place = articles = end = 0
    in_link = False

    def close_block() -> None:
        if pieces:
            text = " ".join(html.unescape("".join(pieces)).split())
            if text:
                top = open_[-1]
                heading = top.tag in ("h1", "h2", "h3", "h4", "h5", "h6")
                link_text = " ".join(html.unescape("".join(linked)).split()) if linked else ""
                marks = top.marks
                if heading and top.tag != "h1" and _COMMENT_HEADING.fullmatch(text):
                    # What follows in the same element are comments.
                    marks = open_[-2].marks = (*marks, _Mark("nav"))
                blocks.append(Block(text, len(link_text), place, heading, top.article, top.main, marks))
            pieces.clear()
            linked.clear()

    def close_elements(down_to: int) -> None:
        nonlocal in_link
        in_link = open_[down_to].in_link
        for e in open_[down_to:]:
            count[e.tag] -= 1
        del open_[down_to:]

    for m in _MARKUP.finditer(page):
        if m.start() > end:
            pieces.append(page[end:m.start()])
            if in_link:
                linked.append(pieces[-1])
        end = m.end()
        tag = (m["tag"] or "").lower()
        if tag == "br":
            pieces.append(" ")
        elif tag == "a":
            in_link = not m["end"]
        elif tag in BLOCKS:
            close_block()
            place += 1
            if m["end"]:
                for i in range(len(open_) - 1, 0, -1) if count[tag] else ():
                    if open_[i].tag == tag:
                        close_elements(i)
                        break
                    if open_[i].tag in ("article", "table") and tag not in ("main", "body", "html"):
                        break
                continue
            if open_[-1].tag == "p" or (open_[-1].tag[:1] == "h" and open_[-1].tag[1:].isdigit()):
                close_elements(len(open_) - 1)
            ended, parents = _ENDS.get(tag, ((), ()))
            for i in range(len(open_) - 1, 0, -1) if any(count[t] for t in ended) else ():
                if open_[i].tag in ended:
                    close_elements(i)
                    break
                if open_[i].tag in parents:
                    break
            if tag == "hr":
                continue
            above = open_[-1]
            words, main = _names(m["attributes"]) if m["attributes"] else (set(), False)
            main |= tag == "main"
            if tag in ("h1", "main", "article") or main:
                for mark in above.marks:
                    mark.void |= mark.tag == "form" or (tag != "article" and mark.tag not in NO_ARTICLE)
            marks = above.marks
            if len(marks) < DEEPEST and (
                    (tag in NO_ARTICLE and not (tag == "header" and (above.article or above.main)))
                    or (tag not in ("html", "body", "main", "h1") and words & NO_ARTICLE_WORDS)):
                marks += (_Mark(tag if tag in NO_ARTICLE else "named"),)
            article = above.article
            if tag == "article" and not article:
                article = articles = articles + 1
            count[tag] += 1
            open_.append(_Element(tag, marks, article, above.main or main, in_link))
    pieces.append(page[end:])
    if in_link:
        linked.append(pieces[-1])
    close_block()
    return blocks


def _stop_words(text: str) -> float:
    words = [w.strip(".,;:!?()\"'").lower() for w in text.split()]
    return max(sum(w in known for w in words) for known in STOP_WORDS.values()) / len(words)


def classify(blocks: list[Block]) -> list[bool]:
    """Whether each block belongs to the main text."""
    plain = [not all(m.void for m in b.marks) for b in blocks]
    sizes: dict[int, int] = {}
    for b, marked in zip(blocks, plain):
        if b.article and not marked:
            sizes[b.article] = sizes.get(b.article, 0) + len(b.text) - b.linked
    article = max(sizes, key=lambda a: (sizes[a], -a), default=0)
    declared = [b.article == article if article else b.main for b in blocks]
    anything = any(d and not marked for d, marked in zip(declared, plain))
    density = [0.0 if anything or marked else _stop_words(b.text) for b, marked in zip(blocks, plain)]
    # In a language without known stop words length alone decides.
    readable = any(d >= SPARSE and len(b.text) >= SHORT for b, d in zip(blocks, density))

    labels: list[bool | None] = []
    for b, marked, inside, dense in zip(blocks, plain, declared, density):
        many_links = b.linked >= MANY_LINKS * len(b.text)
        if marked:
            labels.append(False)
        elif anything:
            labels.append((None if many_links else True) if inside else None if b.heading and b.main else False)
        elif many_links:
            labels.append(False)
        elif len(b.text) < SHORT or SPARSE <= dense < DENSE:
            labels.append(None)
        else:
            labels.append(dense >= DENSE or not readable)

    far = float("inf")
    before: list[tuple[float, bool]] = []
    last = (-far, False)
    for b, label in zip(blocks, labels):
        before.append((b.place - last[0], last[1]))
        last = (b.place, label) if label is not None else last
    kept = []
    last = (far, False)
    for b, label, (distance, earlier) in zip(reversed(blocks), reversed(labels), reversed(before)):
        if label is None:
            gap = last[0] - b.place
            kept.append(earlier if distance < gap else last[1] if gap < distance else earlier or last[1])
        else:
            kept.append(label)
            last = (b.place, label)
    return kept[::-1]


def main_text(page: str) -> str:
    """The blocks of the main text with an empty line between them."""
    blocks = blocks_of(page)
    return "\n\n".join(b.text for b, good in zip(blocks, classify(blocks)) if good)


def extract_text(pages: DataFrame) -> DataFrame:
    """The main text of every page: ``page_id``, ``url``, ``text`` and ``n_chars``, its length in code points.

    ``pages`` has ``page_id``, ``url`` and ``html``; other columns are ignored
    and repeated rows stay.  A NULL or empty page, and one without any main
    text, has an empty ``text``.
    """

    def run(batches):
        for b in batches:
            texts = [main_text(text_of(page)) for page in b["html"]]
            yield {"page_id": b["page_id"], "url": b["url"], "text": texts, "n_chars": [len(t) for t in texts]}

    key_type = dict(pages.dtypes)["page_id"]
    return map_batches(pages.select("page_id", "url", "html"), run,
                       f"page_id {key_type}, url string, text string, n_chars bigint")
