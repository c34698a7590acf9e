"""Split an HTML page into its leaf blocks of text, each with features of where it stands."""

from __future__ import annotations

import html
import re
from typing import NamedTuple

# Comments, elements whose content is no text, tags, and declarations.
TOKENS = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|template|noscript|iframe|svg|textarea|title|select)\b(?:[^>\"']|\"[^\"]*\"|'[^']*')*>"
    r"(?:.*?</\1\s*>|.*\Z)"
    r"|<head(?=[\s>])[^>]*>(?:.*?</head\s*>)?"  # its end tag may be left out
    r"|<(/?)([a-z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>"
    r"|<[!?][^>]*>", re.I | re.S)
NAMES = re.compile(r"""\b(?:class|id|role|itemprop)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)

# Elements that stand inside a line of text; all others begin and end a block.
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small "
                   "span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# An opening tag closes an open element of the same kind unless one of these lies between them.
CLOSED_BY_NEXT = {"p": (), "li": ("ul", "ol", "menu"), "dt": ("dl",), "dd": ("dl",), "tr": ("table",),
                  "td": ("tr", "table"), "th": ("tr", "table"), "option": ("select",)}


class Block(NamedTuple):
    text: str
    around: frozenset[str]
    own: tuple[str, ...]


def own_features(text: str, tag: str, linked: int) -> tuple[str, ...]:
    size = len(text)
    share = min(3, 4 * linked // max(size, 1))
    ending = text[-1] if text[-1] in ".!?:…\"" else "word"
    marks = [f"has:{c}" for c in "©|»@" if c in text]
    return (f"tag:{tag}", f"size:{min(size.bit_length(), 10)}", f"links:{share}", f"ends:{ending}", *marks)


def leaf_blocks(page: str) -> list[Block]:
    """The page's blocks in order; character references are decoded and white space is collapsed."""
    blocks: list[Block] = []
    stack: list[tuple[str, frozenset[str]]] = [("", frozenset())]
    pieces: list[str] = []
    linked, in_link, at = 0, 0, 0

    def close_block() -> None:
        nonlocal linked
        text = " ".join(html.unescape("".join(pieces)).split())
        if text:
            tag = next((name for name, _ in reversed(stack) if name not in INLINE), "")
            blocks.append(Block(text, stack[-1][1], own_features(text, tag, linked)))
        pieces.clear()
        linked = 0

    for token in TOKENS.finditer(page):
        if token.start() > at:
            pieces.append(page[at:token.start()])
            linked += (token.start() - at) * in_link
        at = token.end()
        name = (token[3] or "").lower()
        if not name:
            continue
        if name == "br":
            pieces.append(" ")
        if name not in INLINE:
            close_block()
        if token[2]:
            if name == "a":
                in_link = 0
            depth = next((i for i in range(len(stack) - 1, 0, -1) if stack[i][0] == name), 0)
            if depth and (name not in INLINE or all(n in INLINE for n, _ in stack[depth:])):
                del stack[depth:]
            continue
        if name == "a":
            in_link = 1
        if name in VOID or token[4].endswith("/") and name not in ("a", "p", "div"):
            continue
        if name not in INLINE:
            while stack[-1][0] in INLINE:  # unclosed inline elements end with their block
                stack.pop()
            closes = "p" if name not in CLOSED_BY_NEXT else name
            if any(closes == n for n, _ in stack[-12:]):
                fence = CLOSED_BY_NEXT[closes]
                depth = next((i for i in range(len(stack) - 1, 0, -1) if stack[i][0] == closes or stack[i][0] in fence), 0)
                if depth and stack[depth][0] == closes:
                    del stack[depth:]
        around = stack[-1][1]
        if name not in INLINE:
            names = " ".join(a or b or c for a, b, c in NAMES.findall(token[4])) if "=" in token[4] else ""
            new = {f"in:{name}", *(f"name:{w}" for w in re.findall(r"[a-z]+", names.lower()))}
            around = around if new <= around else around | new
        stack.append((name, around))
    pieces.append(page[at:])
    close_block()
    return blocks
