"""The main text of web pages, found by two passes over their blocks of text.

A page is cut into blocks at block-level tags. The first pass judges each block by itself, from its
length, its share of text inside links and its share of stop words: prose is content, link lists are
not, and short blocks stay undecided. The second pass gives each undecided block the label of its
nearest decided neighbours. Elements that say what they are take part in this: text inside menus,
sidebars, forms, adverts, notices or comments is never content, and inside an ``article`` or ``main``
element only link lists are turned down.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

# Frequent short words of English, German, French and Spanish.
STOP_WORDS = frozenset(
    """a an and are as at be but by for from had has have he his in is it its not of on or she that the their they
    this to was we were which who will with you your
    aber als am auch auf aus bei das dass dem den der des die durch ein eine einem einen einer er es für hat ich im
    ist mit nach nicht noch oder sich sie sind über um und von vor war wie wir wird zu zum zur
    au aux avec ce cette ces dans de des du elle en est et il ils je la le les leur lui mais ne nous on ou où par
    pas plus pour que qui sa se ses son sont sur un une vous
    al como con del el ella ellos era esta este ha hay las lo los más me mi muy no nos para pero por porque se si
    sin sobre su sus también una y ya""".split()
)

# Elements whose text is never part of a page's prose.
UNSEEN = frozenset("head script style noscript template svg math iframe object canvas audio video select textarea button".split())
# Of these, the ones whose text is not parsed for tags.
RAW = frozenset("script style noscript iframe textarea".split())
BOILERPLATE = frozenset("nav aside footer form menu dialog".split())
LANDMARKS = frozenset("article main".split())
BLOCKS = BOILERPLATE | LANDMARKS | frozenset(
    """address blockquote body caption center dd details div dl dt fieldset figcaption figure h1 h2 h3 h4 h5 h6 header
    hgroup hr html legend li ol p pre search section summary table tbody td tfoot th thead title tr ul""".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# An element of a group ends when the next one of its group begins.
SIBLINGS = {name: group for group in ({"p"}, {"li"}, {"dt", "dd"}, {"td", "th"}, {"tr"}, {"tbody", "thead", "tfoot"}) for name in group}

# Words in a class, id or role that mark what an element holds.
COMMENT_WORDS = frozenset("comment comments disqus replies respond".split())
BOILERPLATE_WORDS = COMMENT_WORDS | frozenset(
    """ad ads advert advertisement advertisements adverts alert banner breadcrumb breadcrumbs complementary consent
    contentinfo cookie cookies copyright dialog disclaimer footer gdpr login masthead menu modal nav navbar navigation
    newsletter notice notification pager pagination popup promo promoted promotion recommended related search share
    sharing sidebar signup skip social sponsor sponsored subscribe subscription teaser toolbar widget""".split()
)
# Names such as "has-sidebar" describe a page, not the element's own text.
DESCRIBES = ("has", "is", "no", "with", "without")

_TAG = re.compile(
    r"<!--(?:>|->|.*?(?:--!?>|\Z))|<[!?][^>]*>?"
    r"|<(?P<end>/?)(?P<name>[A-Za-z][^\s/>]*)(?P<rest>(?:[^>=]++|=\s*+(?:\"[^\"]*+\"|'[^']*+')?+)*+)>?",
    re.DOTALL,
)
_ATTRIBUTE = re.compile(r"(?<![^\s\"'/])(class|id|role|hidden|aria-hidden|style)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]*)))?(?![^\s/=])", re.IGNORECASE)
_HIDDEN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_WORD = re.compile(r"[^\W\d_]+")
_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")


@dataclass(frozen=True)
class BlockRules:
    """Where the first pass draws its lines; lengths are in code points."""

    short: int = 70
    long: int = 200
    link_share: float = 0.5
    stop_share: float = 0.1
    stop_words: frozenset[str] = field(default=STOP_WORDS, repr=False)


@dataclass(slots=True)
class Block:
    """A run of text between block-level tags. ``section`` numbers the article it lies in, or is 0."""

    text: str
    linked: int
    boilerplate: bool
    section: int


def _says_boilerplate(name: str, rest: str, in_article: bool) -> tuple[bool, bool]:
    """Whether a tag marks its text as boilerplate, and whether as comments."""
    if name in BOILERPLATE or (name == "header" and not in_article):
        return True, False
    found = boilerplate = False
    for attribute, *values in _ATTRIBUTE.findall(rest) if rest and not rest.isspace() else ():
        attribute, value = attribute.lower(), "".join(values)
        if attribute == "hidden" or (attribute == "aria-hidden" and value.lower() == "true"):
            boilerplate = True
        elif attribute == "style":
            boilerplate |= bool(_HIDDEN.search(value))
        elif attribute in ("class", "id", "role"):
            for token in value.split():
                parts = [p.lower() for p in _PART.findall(token)]
                if parts and parts[0] not in DESCRIBES:
                    found |= not COMMENT_WORDS.isdisjoint(parts)
                    # The classes of an article name its topics, and those of a page its layout.
                    if name not in LANDMARKS and name not in ("html", "body"):
                        boilerplate |= parts[0] in BOILERPLATE_WORDS or parts[-1] in BOILERPLATE_WORDS
    if name in ("html", "body", "main"):
        return False, False
    return boilerplate or found, found


def page_blocks(page: str) -> Iterator[Block]:
    """The blocks of a page in their order, white space settled and character references decoded.

    Unclosed and misplaced tags are closed as far as the next tags show where they must have ended.
    """
    # Open elements that matter, innermost last: name, boilerplate, comments, section.
    still = ("", False, False, 0)
    opened = [still]
    text, linked, sections = [], 0, 0
    link = False
    at, end = 0, len(page)

    def block() -> Iterator[Block]:
        nonlocal linked
        words = " ".join(html.unescape("".join(text)).split())
        text.clear()
        chars, linked = linked, 0
        if words:
            _, boilerplate, _, section = opened[-1]
            yield Block(words, chars, boilerplate, section)

    while at < end:
        tag = _TAG.search(page, at)
        piece = page[at : tag.start() if tag else end]
        if piece:
            text.append(piece)
            if link:
                linked += len("".join(html.unescape(piece).split()))
        if tag is None:
            break
        at = tag.end()
        name = (tag["name"] or "").lower()
        if not name:
            continue
        if tag["end"]:
            if name == "a":
                link = False
            elif name in BLOCKS:
                yield from block()
                link = False
            for i in range(len(opened) - 1, 0, -1):
                if opened[i][0] == name:
                    del opened[i:]
                    break
                if opened[i][0] in LANDMARKS and name not in BLOCKS:
                    break
            continue
        if name in UNSEEN:
            if name in RAW or name in ("svg", "math", "head"):
                # A head whose end tag is missing ends where the body begins.
                stop = re.compile(r"</head\s*>|(?=<body\b)" if name == "head" else rf"</{name}\s*[^>]*>", re.IGNORECASE)
                last = None if tag["rest"].endswith("/") and name in ("svg", "math") else stop.search(page, at)
                at = last.end() if last else at if name in ("head", "svg", "math") else end
                text.append(" ")
                continue
        if name == "a":
            link = True
        elif name == "br" or name in ("img", "input", "wbr"):
            text.append("" if name == "wbr" else " ")
        if name in BLOCKS:
            yield from block()
            while opened[-1][0] == "p" or opened[-1][0] in SIBLINGS.get(name, ()):
                opened.pop()
        if name in VOID:
            continue
        _, boilerplate, comments, section = opened[-1]
        own, own_comments = _says_boilerplate(name, tag["rest"], bool(section))
        if name in UNSEEN:
            own = True
        if name in LANDMARKS and not comments and not own_comments:
            # An article inside something left open is still an article.
            boilerplate = own
            if not section:
                sections += 1
                section = sections
        if name in BLOCKS or name in UNSEEN or own != boilerplate and own:
            if own and not boilerplate and name not in BLOCKS:
                # Inline boilerplate is a block of its own.
                yield from block()
            opened.append((name, boilerplate or own, comments or own_comments, section))
    yield from block()


def _judge(block: Block, rules: BlockRules) -> bool | None:
    """The first pass: content, boilerplate, or None for blocks too short to tell."""
    size = len(block.text)
    if block.linked > rules.link_share * size:
        return False
    if size < rules.short:
        return False if "\N{COPYRIGHT SIGN}" in block.text and not block.section else None
    words = _WORD.findall(block.text.lower())
    stops = sum(map(rules.stop_words.__contains__, words))
    if stops >= rules.stop_share * max(len(words), 1):
        return True if size >= rules.long or block.section else None
    # Prose in an unlisted language has no stop words; inside an article it is still prose.
    return None if block.section or size < rules.long else False


def _inherit(labels: list[bool | None]) -> list[bool]:
    """The second pass: each undecided label becomes that of its nearest decided neighbour.

    Between two equally near ones content wins. Where nothing is decided, all of it is content.
    """
    before, after = [], []
    for found, order in ((before, labels), (after, labels[::-1])):
        near, label = len(labels), None
        for own in order:
            near, label = (0, own) if own is not None else (near + 1, label)
            found.append((near if label is not None else len(labels) + 1, not label))
    nearest = [min(pair) for pair in zip(before, reversed(after))]
    return [near > len(labels) or not turned_down for near, turned_down in nearest]


def main_text(page: str | None, rules: BlockRules = BlockRules()) -> str:
    """The main text of one page: its content blocks, joined by empty lines."""
    blocks = list(page_blocks(page or ""))
    kept: dict[int, bool] = {}
    by_section: dict[int, list[int]] = {}
    for i, block in enumerate(blocks):
        # An element that is marked as boilerplate says nothing about the paragraphs around it.
        if not block.boilerplate:
            by_section.setdefault(block.section, []).append(i)
    for members in by_section.values():
        kept.update(zip(members, _inherit([_judge(blocks[i], rules) for i in members])))
    sizes = [0, 0]
    for i, keep in kept.items():
        sizes[bool(blocks[i].section)] += keep * len(blocks[i].text)
    inside_only = sizes[1] >= sizes[0] and sizes[1] > 0
    return "\n\n".join(b.text for i, b in enumerate(blocks) if kept.get(i) and (b.section or not inside_only))


def extract_main_text(pages: DataFrame, rules: BlockRules = BlockRules()) -> DataFrame:
    """``pages`` with the main ``text`` of their ``html`` in its place, and its length ``n_chars``.

    A null or empty ``html``, or one without content, gives an empty text. Pages are handled one by
    one and whole; equal pages give equal texts. ``text`` and ``n_chars`` replace input columns of
    these names, all other columns are kept.
    """
    names = [c for c in pages.columns if c not in ("html", "text", "n_chars")]

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(page.as_py(), rules) for page in batch.column("html")]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in names), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                names=[*names, "text", "n_chars"],
            )

    fields = ", ".join(f"`{f.name.replace('`', '``')}` {f.dataType.simpleString()}" for f in pages.select(*names).schema)
    return pages.select(*names, "html").mapInArrow(extract, f"{fields}, text string, n_chars long" if names else "text string, n_chars long")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    pages = spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url", "html")
    return extract_main_text(pages)
