"""A small reader of web pages: the elements that lay out a page, and its text in blocks."""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from html import unescape

MATH = frozenset("annotation annotation-xml maction math menclose merror mfrac mi mmultiscripts mn mo mover mpadded mphantom mprescripts mroot mrow ms mspace msqrt mstyle msub msubsup msup mtable mtd mtext mtr munder munderover none semantics".split())
INLINE = MATH | frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark nobr q ruby rb rp rt rtc s samp small span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base basefont bgsound br col embed frame hr img input keygen link meta param source track wbr".split())
UNSEEN = frozenset("head script style template noscript noembed noframes iframe object svg canvas audio video map datalist title textarea select annotation annotation-xml mphantom".split())
RAW = frozenset("script style textarea title noscript noembed noframes iframe".split())
# A start tag of the first kind ends an open element of the second kind, unless one of the third lies between.
ENDS = {
    **dict.fromkeys("address article aside blockquote center details dialog dir div dl fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr main menu nav ol p pre search section summary table ul".split(), ("p",)),
    "li": ("li", "p"), "dt": ("dt", "dd", "p"), "dd": ("dt", "dd", "p"), "option": ("option",), "optgroup": ("option", "optgroup"),
    "tr": ("tr", "td", "th"), "td": ("td", "th"), "th": ("td", "th"), "tbody": ("tbody", "thead", "tr", "td", "th"), "tfoot": ("tbody", "thead", "tr", "td", "th"), "body": ("head",),
}
SCOPES = {"li": {"ul", "ol", "menu"}, "dt": {"dl"}, "dd": {"dl"}}
BARRIERS = frozenset("table button caption html marquee object template".split())
_TAG = re.compile(
    r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']++|\"[^\"]*\"|'[^']*')*+|[^>]*)(?:>|\Z)|<[!?/][^>]*(?:>|\Z)", re.S
)
_NAMES = re.compile(r"""(?:^|[\s"'])(class|id|role|keep)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_WORD = re.compile(r"[a-z]+")


@dataclass
class Element:
    """A layout element. ``link`` and ``text`` are the characters in links and in all directly
    held text, ``stops`` the sentence marks in it, ``names`` the words of class, id and role."""

    tag: str
    parent: int
    depth: int
    names: frozenset[str] = frozenset()
    keep: bool = False
    text: int = 0
    link: int = 0
    stops: int = 0
    pieces: int = 0


@dataclass
class Page:
    elements: list[Element] = field(default_factory=lambda: [Element("html", -1, 0)])
    texts: list[tuple[int, int, str]] = field(default_factory=list)  # block, element, decoded text


def words_of(text: str) -> frozenset[str]:
    """Lower-case words without a plural s, also where capitals join them (``sideBar``)."""
    spaced = re.sub(r"([a-z])([A-Z])", r"\1 \2", text).lower()
    return frozenset(w[:-1] if len(w) > 3 and w.endswith("s") else w for w in _WORD.findall(spaced))


def read_page(html: str | None) -> Page:
    """Elements in page order and the text they hold. Tags left open are closed as browsers do;
    what is never shown (scripts, styles, head) is left out. NULL counts as empty."""
    html = html or ""
    page = Page()
    elements, texts = page.elements, page.texts
    stack: list[tuple[str, int]] = [("html", 0)]  # open tags with the layout element they lie in
    block, unseen, links, at, end = 0, 0, 0, 0, len(html)

    def close(depth: int) -> None:
        nonlocal block, unseen, links
        for tag, _ in stack[depth:]:
            unseen -= tag in UNSEEN
            links -= tag == "a"
            block += tag not in INLINE
        del stack[depth:]

    while at < end:
        tag_at = html.find("<", at)
        match = _TAG.match(html, tag_at) if tag_at >= 0 else None
        stop = end if tag_at < 0 else tag_at if match else tag_at + 1
        if stop > at and not unseen:
            text = html[at:stop]
            text = unescape(text) if "&" in text else text
            owner = stack[-1][1]
            texts.append((block, owner, text))
            element, size = elements[owner], len(text.strip())
            element.text += size
            element.link += size if links else 0
            element.stops += text.count(".") + text.count(",")
        at = match.end() if match else stop
        if not match or not match[2]:
            continue
        tag = match[2].lower()
        if match[1]:
            for depth in range(len(stack) - 1, 0, -1):
                if stack[depth][0] == tag:
                    close(depth)
                    break
                if stack[depth][0] in BARRIERS or tag in INLINE and stack[depth][0] not in INLINE:
                    break
            continue
        if tag == "br":
            texts.append((block, stack[-1][1], " "))
            continue
        for depth in range(len(stack) - 1, 0, -1) if tag in ENDS else ():
            if stack[depth][0] in BARRIERS or stack[depth][0] in SCOPES.get(tag, ()):
                break
            if stack[depth][0] in ENDS[tag]:
                close(depth)
                if tag not in ("tr", "tbody", "tfoot"):
                    break
        owner = stack[-1][1]
        if tag in INLINE or tag in VOID:
            block += tag == "hr"
            elements[owner].pieces += 1
        elif tag not in ("html", "body") and not unseen and tag not in UNSEEN:
            found = {m[1].lower(): m[2] or m[3] or m[4] or "" for m in _NAMES.finditer(match[3])} if "=" in match[3] else {}
            keep = found.pop("keep", "") == "1"
            elements.append(Element(tag, owner, elements[owner].depth + 1, words_of(" ".join(found.values())) if found else frozenset(), keep))
            owner = len(elements) - 1
        if tag in VOID or match[3].endswith("/") and tag not in RAW and (tag in UNSEEN or tag in MATH):
            continue
        block += tag not in INLINE
        stack.append((tag, owner))
        unseen += tag in UNSEEN
        links += tag == "a"
        if tag in RAW:
            closing = re.compile(rf"</{tag}\b", re.I).search(html, at)
            at = closing.start() if closing else end
    return page
