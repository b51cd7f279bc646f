"""Main text of web pages, by two passes of rules over their text blocks.

The first pass looks at each block alone: blocks in menus, headers, footers,
sidebars, forms, adverts, notices and comments are bad, and so are blocks made of
links; long blocks rich in stop words are good; the rest is undecided. The
second pass gives each undecided block the label of the nearest decided block.
On pages that mark their article, blocks outside it are bad, and undecided
blocks look for neighbours inside it only. Share links, adverts and the like within a
line are left out, and the rest of the line stays one block. A class, id or role that
speaks of boilerplate is overruled if the element holds nearly all the page's prose. On a
page in a language whose stop words are not known, length and links alone decide.

Rows: null or empty html gives empty text. Markup that is cut off, unclosed or
wrongly nested is read as far as it goes. All columns are kept;
result columns replace those of the same name.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame

from aisle.llm.rows import put_back, schema_with, set_aside, text_slices

#: Common function words of English, German, French and Spanish.
STOP_WORDS = frozenset("""
a all an and are as at be been but by can do for from had has have he her his i if in into is it its more my no not
of on one or our out she so some than that the their them then there these they this to up was we were what when
which who will with would you your
als am auch auf aus bei bin bis das dass dem den der des die doch durch ein eine einem einen einer es für hat haben
ich ihr im ist ja kein man mit nach nicht noch nur oder sein sich sie sind so über um und uns unter vom von vor war
was wenn werden wie wird wir zu zum zur
au aux avec ce ces cette comme dans de des du elle en est et eux il ils je la le les leur lui ma mais me même mes ne
nos notre nous on ou où par pas pour qu que qui sa se ses son sont sur te tu un une vous
al algo como con cual del desde donde dos el ella ellos entre era es esa ese esta este fue hay la las le lo los más me
mi muy nada no nos o para pero por porque qué se ser si sin sobre son su sus también te tiene todo un una uno y ya yo
""".split())

#: Elements whose text never belongs to an article.
BOILERPLATE_TAGS = frozenset("aside button dialog footer form head iframe menu nav noscript object select svg template".split())

#: Words in an element's class, id or role that mark such text.
BOILERPLATE_NAMES = frozenset("""
ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments complementary consent
contentinfo cookie cookies disqus footer header menu nav navbar navigation newsletter notice pager pagination popup
promo promoted promotion related replies search share sharing sidebar social sponsor sponsored subscribe toolbar widget
""".split())

#: Words that may follow those in a name, as in comment-list or ad-slot-3.
NAME_ENDINGS = frozenset("""
area articles bar body box buttons container content form icons inner item items links list posts section signup slot
stories text wrap wrapper
""".split())

#: Words that mark such text at the end of a name too, as in reader-comments, unless one of
#: ``NEGATIONS`` comes before.
LAST_WORDS = frozenset("advert adverts breadcrumbs comments menu nav navbar navigation replies sidebar".split())
NEGATIONS = frozenset("has hide no show with without".split())

#: Elements that such names never mark.
CONTENT_TAGS = frozenset("html body main article".split())

#: Elements that stay within a line of text.
INLINE_TAGS = frozenset("""
a abbr acronym b bdi bdo big br cite code data del dfn em font i img input ins kbd label mark q ruby rt s samp small
span strike strong sub sup time tt u var wbr
""".split())

#: Elements that stand alone and so never hold text.
VOID_TAGS = frozenset("area base br col embed hr img input link meta param source track wbr".split())

LONG_BLOCK = 70
MANY_LINKS = 0.3
STOP_WORD_DENSITY = 0.15

#: Share of a page's prose, in two blocks or more, with which an element overrules its name.
MOST_PROSE = 0.9

_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)"""
    r"""|<(?P<raw>script|style|textarea|title)\b.*?(?:</(?P=raw)\s*>|\Z)"""
    r"""|<(?P<end>/?)(?P<tag>[a-z][a-z0-9:-]*)(?P<attributes>(?:=\s*"[^"]*"|=\s*'[^']*'|[^>])*+)>"""
    r"""|<[a-z/!?][^>]*(?:>|\Z)""", re.I | re.S)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_WORD = "(?:" + "|".join(sorted(BOILERPLATE_NAMES)) + ")"
_ENDING = rf"(?:{_WORD}|{'|'.join(sorted(NAME_ENDINGS))}|[0-9]+(?:x[0-9]+)?)"
_NAME = re.compile(rf"(?:(?:site|global)[-_]+)?{_WORD}(?:[-_]+{_ENDING})*")


@dataclass(eq=False)
class Named:
    """An element marked as boilerplate by its name, and the next such element around it."""
    outer: Named | None


@dataclass
class Element:
    """An open element other than an inline one."""
    tag: str
    boilerplate: bool  # by its tag or one around it
    named: Named | None
    in_article: bool
    asides: list[str]  # inline elements open in it, from the first that is boilerplate


@dataclass
class Block:
    text: str
    link_chars: int
    boilerplate: bool
    named: Named | None
    in_article: bool


def _has_boilerplate_name(tag: str, attributes: str) -> bool:
    if tag in CONTENT_TAGS or not attributes:
        return False
    return any(_NAME.fullmatch(name) or _ends_as_boilerplate(name)
               for m in _NAMES.findall(attributes) for name in "".join(m).lower().split())


def _ends_as_boilerplate(name: str) -> bool:
    words = re.split("[-_]+", name)
    return words[-1] in LAST_WORDS and NEGATIONS.isdisjoint(words)


def blocks(html: str) -> list[Block]:
    """The text blocks of a page in order, white space collapsed and references decoded."""
    out: list[Block] = []
    pieces: list[str] = []
    links: list[str] = []
    opened = [Element("", False, None, False, [])]
    in_link, at = False, 0

    def close_block() -> None:
        text = " ".join(unescape("".join(pieces)).split())
        if text:
            out.append(Block(text, len(" ".join(unescape("".join(links)).split())),
                             opened[-1].boilerplate, opened[-1].named, opened[-1].in_article))
        pieces.clear()
        links.clear()

    def add_text(text: str) -> None:
        if text and not opened[-1].asides:
            pieces.append(text)
            if in_link:
                links.append(text)

    for m in _MARKUP.finditer(html):
        add_text(html[at:m.start()])
        at = m.end()
        tag = (m["tag"] or "").lower()
        if tag == "a":
            in_link = not m["end"]
        elif tag == "br":
            pieces.append(" ")
        if not tag:
            continue
        inside = opened[-1]
        if tag in INLINE_TAGS:
            if m["end"]:
                # Only blocks within boilerplate can have such an element open around them.
                for element in reversed(opened) if inside.named else [inside]:
                    if tag in element.asides:
                        del element.asides[len(element.asides) - 1 - element.asides[::-1].index(tag):]
                        break
            elif tag not in VOID_TAGS and (inside.asides or _has_boilerplate_name(tag, m["attributes"])):
                inside.asides.append(tag)
            continue
        close_block()
        if m["end"]:
            for k in range(len(opened) - 1, 0, -1):
                if opened[k].tag == tag:
                    del opened[k:]
                    break
        elif tag not in VOID_TAGS:
            if tag == "p" and inside.tag == "p":
                opened.pop()
                inside = opened[-1]
            article = inside.in_article or tag in ("article", "main")
            bad = inside.boilerplate or tag in BOILERPLATE_TAGS or (tag == "header" and not article)
            named = inside.named
            if inside.asides or _has_boilerplate_name(tag, m["attributes"]):
                named = Named(named)
            opened.append(Element(tag, bad, named, article, []))
    add_text(html[at:])
    close_block()
    return out


def _knows_language(found: list[Block]) -> bool:
    """Whether any long block of text has its share of stop words; if none has, they say nothing about the page."""
    return any(len(b.text) >= LONG_BLOCK and b.link_chars <= MANY_LINKS * len(b.text) and _is_dense(b.text) for b in found)


def _is_dense(text: str) -> bool:
    words = text.lower().split()
    return sum(w.strip(".,;:!?\"'()") in STOP_WORDS for w in words) >= STOP_WORD_DENSITY * len(words)


def _judge_names(found: list[Block], known: bool) -> None:
    """Mark blocks in elements with boilerplate names, except in one that holds nearly all prose."""
    def prose(block: Block) -> bool:
        return (not block.boilerplate and len(block.text) >= LONG_BLOCK
                and block.link_chars <= MANY_LINKS * len(block.text) and (not known or _is_dense(block.text)))

    sizes: dict[Named, list[int]] = {}
    for block in found:
        if block.named and prose(block):
            sizes.setdefault(block.named, []).append(len(block.text))
    best = max(sizes, key=lambda n: sum(sizes[n]), default=None)
    overruled = set()
    if best and len(sizes[best]) > 1:
        total = sum(map(sum, sizes.values())) + sum(len(b.text) for b in found if not b.named and prose(b))
        if sum(sizes[best]) >= MOST_PROSE * total:
            while best:
                overruled.add(best)
                best = best.outer
    for block in found:
        block.boilerplate |= block.named is not None and block.named not in overruled


def _first_pass(block: Block, marked: bool, known: bool) -> bool | None:
    """Good, bad or, where the block alone doesn't tell, None."""
    if block.boilerplate or (marked and not block.in_article):
        return False
    if block.link_chars > MANY_LINKS * len(block.text) and not (marked and len(block.text) >= LONG_BLOCK):
        return False
    if len(block.text) < LONG_BLOCK:
        return None
    return True if not known or _is_dense(block.text) else None if marked else False


def main_text(html: str) -> str:
    """The page's article, one line per block."""
    found = blocks(html)
    known = _knows_language(found)
    _judge_names(found, known)
    marked = any(b.in_article and not b.boilerplate for b in found)
    if marked:
        found = [b for b in found if b.in_article and not b.boilerplate]
    labels = [_first_pass(b, marked, known) for b in found]
    decided = [i for i, label in enumerate(labels) if label is not None]
    kept, k = [], 0
    for i, block in enumerate(found):
        label = labels[i]
        if label is None:
            while k < len(decided) and decided[k] < i:
                k += 1
            near = [j for j in (decided[k - 1] if k else None, decided[k] if k < len(decided) else None)
                    if j is not None]
            closest = min((abs(j - i) for j in near), default=0)
            # Of two neighbours equally near, a good one decides; with none, only a marked article does.
            label = any(labels[j] for j in near if abs(j - i) == closest) if near else marked
        if label:
            kept.append(block.text)
    return "\n".join(kept)


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in text_slices(batches, "html"):
        found = [main_text(html or "") for html in part.column("html").to_pylist()]
        yield pa.RecordBatch.from_arrays(
            [*part.columns, pa.array(found, pa.string()), pa.array([len(t) for t in found], pa.int64())],
            [*part.schema.names, "_text", "_n_chars"])


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``pages`` with ``text``, the article of ``html``, and ``n_chars``, its code points."""
    pages = set_aside(pages, "html")
    return put_back(pages.mapInArrow(_extract, schema_with(pages, _text="string", _n_chars="long")).withColumnsRenamed(
        {"_text": "text", "_n_chars": "n_chars"}))
