"""HTML pages as sequences of text blocks with the path of tags around each."""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

#: Elements whose content is never text of the page.
HIDDEN = frozenset("script style noscript template svg iframe object textarea select".split())
#: Elements that stay within a block of text.
INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp "
                   "small span strong sub sup time tt u var wbr input".split())
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Elements that end an open paragraph of theirs.
PARAGRAPHS = {"p": ("p",), "li": ("li", "p"), "dt": ("dt", "dd", "p"), "dd": ("dt", "dd", "p"),
              "tr": ("tr", "td", "th", "p"), "td": ("td", "th", "p"), "th": ("td", "th", "p"), "option": ("option",)}
_BOUNDS = frozenset("article aside body div footer form header main nav section ul ol dl table".split())

DEEPEST = 256  # tags within one another; a page that never closes its tags gets no deeper

#: A quote counts only where a value begins; any other is part of a name.
_TAG = re.compile(r"""<(/?)([a-zA-Z][^\s/>]*+)((?:=\s*+(?:"[^"]*"|'[^']*')|[^>])*+)>""")
_TAG_TO_FIRST_END = re.compile(r"<(/?)([a-zA-Z][^\s/>]*+)([^>]*+)>")
_TEXT = re.compile(r"<?[^<]*+")
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)


@dataclass
class Block:
    path: tuple[str, ...]   # tags, and their classes, ids and roles after a dot
    text: str
    linked: float           # share of the characters within links


def _names(tag: str, attributes: str) -> tuple[str, ...]:
    if "=" not in attributes:
        return (tag,)
    return (tag, *(f".{name.lower()}" for match in _NAMES.findall(attributes)
                   for name in re.split(r"[\s_-]+", "".join(match)) if name))


def _tokens(page: str) -> Iterator[re.Match | str]:
    """Tags and texts of ``page`` in order, without hidden content, in one pass from left to right."""
    at, end, tag = 0, page.rfind(">") + 1, _TAG  # no tag is finished after the end
    while at < end:
        if page[at] != "<":
            stop = page.find("<", at)
            stop = len(page) if stop < 0 else stop
            yield page[at:stop]
            at = stop
            continue
        if page.startswith("<!--", at):
            at = page.find("-->", at + 4) + 3
            if at < 3:
                return
        elif page[at + 1] in "!?":
            at = page.find(">", at) + 1
        elif found := tag.match(page, at) or _TAG_TO_FIRST_END.match(page, at):
            if found.re is not tag:  # a quote without an end takes in the rest of the page: quotes tell nothing here
                tag = _TAG_TO_FIRST_END
            at, name = found.end(), found[2].lower()
            # Of the hidden elements only an svg can close itself.
            if name in HIDDEN and not found[1] and not (name == "svg" and found[3].endswith("/")):
                close = re.compile(rf"</{name}\s*+>", re.I).search(page, at)
                if close is None:
                    return
                at = close.end()
            elif name not in HIDDEN:
                yield found
        else:
            text = _TEXT.match(page, at)
            yield text[0]
            at = text.end()
    yield re.split("<[a-zA-Z/!?]", page[max(at, end):], maxsplit=1)[0]


def read_blocks(page: str) -> list[Block]:
    """The non-empty blocks of ``page`` in order, character references decoded.

    White space inside a block is one space. Comments, scripts, styles and other content that a
    browser does not show as text are left out. Tags may be left open.
    """
    blocks: list[Block] = []
    stack: list[tuple[str, tuple[str, ...]]] = []
    opened: Counter[str] = Counter()  # tags on the stack
    texts: list[str] = []
    linked, path = 0, None

    def end_block() -> None:
        nonlocal linked, path
        text = " ".join("".join(texts).split())
        if text:
            if path is None:  # the stack has changed since
                path = tuple(name for tag, names in stack if tag not in INLINE for name in names)
            blocks.append(Block(path, text, min(1.0, linked / len(text))))
        texts.clear()
        linked = 0

    def close_from(at: int) -> None:
        nonlocal path
        path = None
        for tag, _ in stack[at:]:
            opened[tag] -= 1
        del stack[at:]

    for token in _tokens(page):
        if isinstance(token, str):
            text = html.unescape(token)
            texts.append(text)
            if opened["a"]:
                linked += len(text)
            continue
        closing, tag, attributes = token[1], token[2].lower(), token[3]
        if tag == "br":
            texts.append(" ")
        elif tag not in INLINE:
            end_block()
        if closing:
            if opened[tag]:
                close_from(next(i for i in range(len(stack) - 1, -1, -1) if stack[i][0] == tag))
        elif tag not in VOID and not attributes.rstrip().endswith("/"):
            ends = PARAGRAPHS.get(tag, ("p",) if tag not in INLINE else ())
            if any(opened[end] for end in ends):
                for i in range(len(stack) - 1, -1, -1):
                    if stack[i][0] in ends:
                        close_from(i)
                        break
                    if stack[i][0] in _BOUNDS:
                        break
            if len(stack) < DEEPEST:
                stack.append((tag, _names(tag, attributes)))
                opened[tag] += 1
                path = None
    end_block()
    return blocks
