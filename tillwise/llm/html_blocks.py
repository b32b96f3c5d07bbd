"""Cuts a web page into its leaf blocks of text, each with the tags and class names above it."""

from __future__ import annotations

import re
from dataclasses import dataclass
from html import unescape

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|title|textarea|noscript|template|iframe|select)\b[^>]*+>.*?(?:</(?P=raw)\s*+>|\Z)"
    r"|<(?P<close>/?)(?P<tag>[a-z][^\s/>]*+)(?P<rest>(?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)>"
    r"|<[!?/][^>]*+>", re.I | re.S)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_PARTS = re.compile(r"[a-z]+|[0-9]+")
_INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small "
                    "span strike strong sub sup time tt u var wbr".split())
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Tags that end an open one of the same kind.
_ENDS = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"},
         "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
_SCOPES = frozenset("ul ol dl table article section div body aside nav form main td th".split())


@dataclass
class Block:
    path: tuple[str, ...]
    text: str
    linked: float


def blocks(html: str) -> list[Block]:
    """The blocks in page order. Inline tags do not part a text, all others do. Scripts, styles,
    titles, comments and form fields are left out, character references decoded, and white space
    turned into single spaces. Broken markup never fails: unclosed tags end with their parents."""
    found: list[Block] = []
    stack: list[tuple[str, tuple[str, ...]]] = []
    pieces: list[str] = []
    links, in_link = 0, False

    def flush() -> None:
        nonlocal links
        text = " ".join("".join(pieces).split())
        if text:
            found.append(Block(tuple(x for _, names in stack for x in names), text, min(1.0, links / len(text))))
        pieces.clear()
        links = 0

    def add(text: str) -> None:
        nonlocal links
        if text:
            text = unescape(text) if "&" in text else text
            pieces.append(text)
            links += len(text) * in_link

    at, end = 0, html.rfind(">") + 1
    for token in _TOKEN.finditer(html, 0, end):
        add(html[at:token.start()])
        at = token.end()
        tag = (token["tag"] or "").lower()
        if not tag:
            continue
        if tag == "a":
            in_link = not token["close"]
        if tag in _INLINE:
            continue
        flush()
        if token["close"]:
            depth = next((i for i in range(len(stack) - 1, -1, -1) if stack[i][0] == tag), None)
            if depth is not None:
                del stack[depth:]
            continue
        if tag in _VOID:
            continue
        for i in range(len(stack) - 1, -1, -1) if tag in _ENDS or tag not in ("body", "html") else ():
            if stack[i][0] in _ENDS.get(tag, {"p"}):
                del stack[i:]
                break
            if stack[i][0] in _SCOPES:
                break
        names = [x for m in _NAMES.finditer(token["rest"]) for x in _PARTS.findall((m[1] or m[2] or m[3] or "").lower())]
        stack.append((tag, (f"<{tag}>", *names)))
    add(html[at:])
    flush()
    return found
