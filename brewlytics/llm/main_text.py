"""The main text of web pages, by rules on their blocks in two passes.

The first pass decides what it can: a menu or footer is clutter, and all other blocks go by their length and the density
of links and stop words. A block without any known stop word may be in another language, so its density says nothing. Blocks on which these rules say nothing then take the label of the nearest decided neighbours.
That a block is in an article counts in its favour in both passes, but drops nothing outside.
"""

from __future__ import annotations

import html
import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, functions as F
from pyspark.sql.types import StringType

# Elements whose content isn't text of the page. Those of RAW have no tags inside and, if never closed, go on to its end.
RAW = "script|style|textarea|title"
HIDDEN = set("noscript template select svg iframe object canvas math button".split())
# Elements that begin and end a block.
BLOCKS = set("""address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer
form h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol option p pre section summary table tbody td tfoot th
thead tr ul""".split())
CLUTTER = set("nav footer aside menu dialog header".split())
CONTENT = set("article main".split())
HEADINGS = set("h1 h2 h3 h4 h5 h6".split())
EMPTY = set("area base br col embed hr img input link meta param source track wbr".split())
CLUTTER_ROLES = set("navigation banner complementary contentinfo search dialog alert alertdialog menu menubar".split())
# Words that class and id attributes use for parts beside the main text, but also for the layout around it.
CLUTTER_NAMES = re.compile(r"""(?:^|[\s_-])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|gdpr|notice|popup|modal|newsletter|
subscri\w+|nav\w*|menu|breadcrumbs?|pagination|sidebar|toolbar|widget|footer|masthead|comments?|comment-?list|replies|respond|disqus\w*|
share|sharing|social|related|recommended|login|signup)(?:$|[\s_-])""", re.I | re.X)
# Whole names of parts with readers' comments: these are texts too, so their length and words say nothing.
COMMENT_NAMES = re.compile(r"(?:^|\s)(?:comments?|comments?-?(?:list|area|section|wrap|wrapper|body|content)|post-comments|replies|respond|disqus\w*)(?:$|\s)", re.I)
STOP_WORDS = frozenset("""a about after all also an and are as at be been but by can for from had has have he her his i if in into is it
its more my no not of on one or our she so than that the their them there they this to was we were what when which who will
with would you your
au aux avec ce ces dans de des du elle en est et eux il ils je la le les leur lui mais ne nous on ou par pas pour qu que qui sa
se ses son sur un une vous
aber als am auf aus bei bin bis da das dass dem den der des die ein eine einem einen einer er es für hat ich ihr im in ist ja
mit nach nicht noch nur oder sein sich sie sind so um und uns von vor war wie wir zu zum zur
al como con del el ella ellos era es esta este fue ha hay la las lo los más me mi muy no nos o para pero por que se ser si sin
su sus también te un una uno y ya yo""".split())
SHORT, LONG, SMALL_PART = 70, 200, 500  # characters
LINKED, ALL_LINKED, SOME_STOP_WORDS, MANY_STOP_WORDS = 0.33, 0.80, 0.20, 0.30

PIECE = re.compile(rf"""(?P<gone><!--.*?(?:-->|\Z)|<(?:title|style)(?=[\s/])(?:[^>"']|"[^"]*"|'[^']*')*+(?<=/)>
|<(?P<raw>{RAW})(?=[\s/>])(?:[^>"']|"[^"]*"|'[^']*')*+>.*?(?:</(?P=raw)\s*>|\Z)|<[!?][^>]*>)
|<(?P<close>/?)(?P<tag>[a-z][^\s/>]*)(?P<more>(?:[^>"']|"[^"]*"|'[^']*')*+)(?:>|\Z)|(?P<text>[^<]+|<)""", re.S | re.I | re.X)
ATTRIBUTE = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
BLANKS = re.compile(r"\s+")
WORD = re.compile(r"[^\W_]+")


@dataclass
class NamedPart:
    """An element whose names are those of clutter. They count if it is small or mostly links and has no article inside."""

    around: NamedPart | None
    comments: bool
    size: int = 0
    linked: int = 0
    has_main: bool = False  # main text that also keeps comments: a main element, or an article that is in no other
    has_article: bool = False
    in_clutter: bool = False  # it or an element around it is clutter
    in_comments: bool = False


def _settle_named(parts: list[NamedPart]) -> None:
    """Add up the sizes from the innermost elements outwards, then pass on inwards what is clutter."""
    for part in reversed(parts):
        if outer := part.around:
            outer.size += part.size
            outer.linked += part.linked
            outer.has_main |= part.has_main
            outer.has_article |= part.has_article
    for part in parts:
        spared = part.has_main or part.has_article and not part.comments
        clutter = not spared and (part.comments or part.size < SMALL_PART or part.linked > LINKED * part.size)
        part.in_clutter = clutter or bool(part.around and part.around.in_clutter)
        part.in_comments = clutter and part.comments or bool(part.around and part.around.in_comments)


@dataclass
class Part:
    """An open element: its tag, and what it says about the blocks inside."""

    tag: str
    label: bool | None = None
    article: int = 0
    named: NamedPart | None = None


@dataclass
class Block:
    """A run of text without a block's tag inside.

    ``part``: whether it is in an article (True) or in clutter (False); ``article``: the number of the innermost one, or 0.
    """

    part: bool | None
    article: int = 0
    named: NamedPart | None = None
    heading: bool = False
    pieces: list[str] = field(default_factory=list)
    linked: int = 0
    text: str = ""

    @property
    def link_density(self) -> float:
        return self.linked / max(1, len(self.text))


def _open_part(tag: str, attributes: str, around: Part, articles: int) -> Part:
    """The part that a tag opens; ``articles`` is the number of articles before it."""
    if tag in ("html", "body", "head"):
        return Part(tag, around.label, around.article, around.named)
    given = {name.lower(): a or b or c for name, a, b, c in ATTRIBUTE.findall(attributes)}
    names = [given.get("class", ""), given.get("id", "")]
    comments = tag != "main" and any(COMMENT_NAMES.search(name) for name in names)
    if around.label is False or given.get("role", "").lower() in CLUTTER_ROLES:
        return Part(tag, False, around.article, around.named)
    if tag in CONTENT and not comments:
        if around.named:
            around.named.has_article = True
            around.named.has_main |= tag == "main" or not around.article
        return Part(tag, True, articles + 1, around.named)
    if tag in CLUTTER and not (tag == "header" and around.label):  # an article's own header has its title
        return Part(tag, False, around.article, around.named)
    if comments or tag == "form" or any(CLUTTER_NAMES.search(name) for name in names):
        return Part(tag, around.label, around.article, NamedPart(around.named, comments))
    return Part(tag, around.label, around.article, around.named)


def _visible(page: str) -> Iterator[re.Match]:
    """The page's tags and texts outside hidden elements. Of one that is never closed, only the tag is hidden."""
    pieces = [piece for piece in PIECE.finditer(page) if not piece["gone"]]
    opened, ends = defaultdict(list), {}
    for i, piece in enumerate(pieces):
        if piece["tag"] and (tag := piece["tag"].lower()) in HIDDEN:
            if not piece["close"]:
                if not (tag in ("svg", "math") and piece["more"].endswith("/")):
                    opened[tag].append(i)
            elif opened[tag]:
                ends[opened[tag].pop()] = i
    i = 0
    while i < len(pieces):
        if i in ends:
            i = ends[i]
        else:
            yield pieces[i]
        i += 1


def split_blocks(page: str) -> list[Block]:
    """The page's blocks with text, in order. Tags that are never closed end with the element around them."""
    parts, blocks, links, articles = [Part("")], [Block(None)], 0, 0
    opened, named = Counter(), []
    for piece in _visible(page):
        if text := piece["text"]:
            text = html.unescape(text) if "&" in text else text
            blocks[-1].pieces.append(text)
            blocks[-1].linked += len(BLANKS.sub("", text)) if links else 0
            continue
        tag = piece["tag"].lower()
        if tag == "a":
            links = 0 if piece["close"] else 1
        elif tag == "br":
            blocks[-1].pieces.append(" ")
        elif tag in BLOCKS:
            if piece["close"]:
                while opened[tag]:
                    opened[last := parts.pop().tag] -= 1
                    if last == tag:
                        break
            elif tag not in EMPTY:
                if tag in ("p", "li", "td", "th", "tr", "dd", "dt", "option") and parts[-1].tag == tag:
                    opened[parts.pop().tag] -= 1
                parts.append(_open_part(tag, piece["more"], parts[-1], articles))
                opened[tag] += 1
                if parts[-1].named is not parts[-2].named:
                    named.append(parts[-1].named)
                articles = max(articles, parts[-1].article)
            inner = parts[-1]
            blocks.append(Block(inner.label, inner.article, inner.named, inner.tag in HEADINGS))
    for block in blocks:
        block.text = BLANKS.sub(" ", "".join(block.pieces)).strip()
        if block.named:
            block.named.size += len(block.text)
            block.named.linked += block.linked
    _settle_named(named)
    return [block for block in blocks if block.text]


def stop_word_density(text: str) -> float:
    words = WORD.findall(text.lower())
    return sum(word in STOP_WORDS for word in words) / max(1, len(words))


def first_pass(block: Block) -> bool | None:
    """Main text, clutter, or None for a block that the rules don't decide."""
    if block.part is False:
        return False
    density = stop_word_density(block.text)
    is_text = len(block.text) >= LONG and density >= MANY_STOP_WORDS and block.link_density <= LINKED
    if block.named and (block.named.in_comments or block.named.in_clutter and not is_text):
        return False
    if block.link_density > LINKED:
        return None if block.part and (block.heading or block.link_density <= ALL_LINKED) else False
    if len(block.text) < SHORT:
        return None
    if not density:  # a language whose stop words aren't known: only the length is left to go by
        return True if len(block.text) >= LONG else None
    if density >= MANY_STOP_WORDS or density >= SOME_STOP_WORDS and (block.part or len(block.text) >= LONG):
        return True
    return None if block.part or density >= SOME_STOP_WORDS else False


def _settle_articles(blocks: list[Block], labels: list[bool | None]) -> list[bool | None]:
    """Keep the undecided blocks of articles in which no block is known as main text, but not of mere teasers.

    Such articles are in a language whose stop words aren't known, or have short lines only. They count if they have the
    length of a text, or if nothing else on the page is main text.
    """
    open_text = defaultdict(int)
    for block, label in zip(blocks, labels):
        open_text[block.article] += len(block.text) if label is None else 0
    known = {block.article for block, label in zip(blocks, labels) if label}
    kept = {article for article, size in open_text.items() if article and article not in known and (size >= LONG or not known)}
    return [True if label is None and block.article in kept else label for block, label in zip(blocks, labels)]


def second_pass(labels: list[bool | None], in_article: bool = False) -> list[bool]:
    """Give undecided blocks the label of the nearest decided one; of two as near, main text only if both are.

    In an article it is enough that the nearest before or after is main text. Where no block is decided, all are kept.
    """
    def nearest(order):
        last, out = None, {}
        for i in order:
            last = i if labels[i] is not None else last
            out[i] = last
        return out
    before, after = nearest(range(len(labels))), nearest(range(len(labels) - 1, -1, -1))

    def inherit(i: int) -> bool:
        near = [j for j in (before[i], after[i]) if j is not None]
        if in_article:
            return any(labels[j] for j in near)
        distance = min((abs(i - j) for j in near), default=0)
        return all(labels[j] for j in near if abs(i - j) == distance)
    return [inherit(i) if label is None else label for i, label in enumerate(labels)]


def classify(blocks: list[Block]) -> list[bool]:
    """Which blocks are main text. Those of an article with main text have only each other as neighbours."""
    labels = _settle_articles(blocks, [first_pass(block) for block in blocks])
    members = defaultdict(list)
    for i, block in enumerate(blocks):
        members[block.article].append(i)
    for article, inside in members.items():
        if article and any(labels[i] for i in inside):
            for i, label in zip(inside, second_pass([labels[i] for i in inside], in_article=True)):
                labels[i] = label
    return second_pass(labels)


def extract(page: str | None) -> str:
    """The main text of one page, a line for each block; empty for null, for no text and where all is clutter."""
    blocks = split_blocks(page or "")
    return "\n".join(block.text for block, kept in zip(blocks, classify(blocks)) if kept)


def main_text(page: Column | str) -> Column:
    """The main text of a column of whole HTML pages: never null, and as long as it is."""
    def run(pages: pa.Array) -> pa.Array:
        return pa.array([extract(page.as_py()) for page in pages], pa.string())
    return F.arrow_udf(run, StringType())(page)
