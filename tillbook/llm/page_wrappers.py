"""Main text of web pages by wrappers inferred for each host.

Pages of one host come from one template.  A wrapper is the union-free regular
expression behind them: elements in order, some optional `( )?`, some repeated
`( )+`, and text that is either the template's own or a slot `#`.  It starts as
the first page's token stream; every further page is aligned to it.  Where the
streams differ, elements that one side lacks become optional, and different texts
become a slot.  Where a kind of element comes back after others, all between its
first and its last place become a repeated group, so each kind has one place in
its parent, and aligning takes time in proportion to a page's length.

The main part is the smallest region around most of the text in slots that also
holds the headings and paragraphs beside it.  Where pages mark articles
themselves, the marks narrow that part down, if they hold enough of its text.
"""

from __future__ import annotations

import html
import json
import re
from bisect import bisect_left
from collections import Counter
from dataclasses import dataclass, field
from functools import lru_cache

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PAGES_PER_HOST = 20  # sampled to infer a wrapper; it is then applied to all pages

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|noscript|template|svg|iframe|textarea|title|object)\b.*?(?:</(?P=raw)\s*>|\Z)"
    r"""|</?[a-z](?:[^"'>]|"[^"]*"|'[^']*')*+>|</?[a-z][^>]*>|<[!?][^>]*>|[^<]+|<""",
    re.S | re.I,
)
ATTRIBUTE = re.compile(r"""\b(class|id|role|itemprop)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)

#: Elements inside a line of text.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt "
    "ruby s samp small span strike strong sub sup time tt u var wbr".split()
)
VOID = frozenset("area base col embed hr input link meta param source track".split())
#: Elements that end an open element of their group when they start.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
        "th": {"td", "th"}, "option": {"option"}}
#: Elements that hold text of an article, but never all of it.
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
TEXTUAL = HEADINGS | frozenset("blockquote dl figure ol p pre ul".split())
#: Elements around an article, and words in class, id or role that mark such parts.
FURNITURE = frozenset("aside button dialog footer form head menu nav select".split())
FURNITURE_WORDS = frozenset(
    "ad ads advert advertisement advertising adverts banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies disqus footer gdpr login menu modal nav navbar "
    "navigation newsletter notice notification pager pagination popup promo promotion recommended "
    "related respond search share sharing sidebar signup social sponsor sponsored subscribe toolbar "
    "widget".split()
)
#: Words that are certain as a whole class or id; inside other names, or for other
#: words and forms, an element with most of a page's text is no furniture.
DISCUSSION = frozenset("comment comments disqus respond".split())


@dataclass
class Element:
    """A block element, or a text if `tag` is empty."""

    label: str
    tag: str = ""
    furniture: bool = False
    doubtful: bool = False  # furniture by a word or as a form only
    article: bool = False
    text: str = ""
    linked: int = 0  # characters of the text that are in links
    children: list[Element] = field(default_factory=list)
    size: int = 0  # characters outside links and furniture, without or with doubtful furniture
    most: int = 0
    articles: int = 0  # outermost articles inside, in doubtful furniture too


@lru_cache(maxsize=50_000)
def _tag(token: str) -> tuple[bool, str, str, bool, bool, bool]:
    """Whether a tag closes, its name, its label, and what its element is:
    furniture, whether that is doubtful, and an article."""
    name = re.match(r"</?([a-z][^\s/>]*)", token, re.I)[1].lower()
    if token[1] == "/":
        return True, name, "", False, False, False
    marks = {k.lower(): v.strip("\"'") for k, v in ATTRIBUTE.findall(token)}
    named = " ".join(marks.get(k, "") for k in ("class", "id", "role"))
    words = set(re.split(r"[^a-z]+", re.sub(r"(?<=[a-z])(?=[A-Z])", "-", named).lower()))
    # Numbers in names tell pages apart, not parts of the template.
    kinds = [k for k in f"{marks.get('class', '')} {marks.get('id', '')}".split() if not re.search(r"\d", k)]
    article = name == "article" or marks.get("itemprop") == "articleBody"
    furniture = name in FURNITURE or bool(words & FURNITURE_WORDS) and name not in ("html", "body", "main")
    certain = name in FURNITURE - {"form"} or bool(set(named.lower().split()) & DISCUSSION)
    return False, name, ".".join([name, *kinds]), furniture, furniture and not certain, article


def parse_page(page: str) -> Element:
    """Blocks of a page as a tree; markup need not be well-formed."""
    root = Element("", "page")
    stack, opened, parts, linked, in_link = [root], Counter(), [], 0, False

    def flush():
        nonlocal linked
        text = " ".join("".join(parts).split())
        if text:
            stack[-1].children.append(Element("#", text=text, linked=min(linked, len(text))))
        parts.clear()
        linked = 0

    def shut() -> str:
        tag = stack.pop().tag
        opened[tag] -= 1
        return tag

    for match in TOKEN.finditer(page):
        token = match[0]
        if token[0] != "<" or token == "<":
            text = html.unescape(token)
            parts.append(text)
            linked += len(text) * in_link
            continue
        if match["raw"] or token[1] in "!?":
            continue
        closes, name, label, furniture, doubtful, article = _tag(token)
        if name in INLINE and not furniture and not (closes and stack[-1].tag == name):
            in_link = in_link if name != "a" else not closes
            if name in ("br", "wbr"):
                parts.append(" " if name == "br" else "")
            continue
        flush()
        if closes:
            while opened[name]:
                if shut() == name:
                    break
            continue
        if name not in INLINE and stack[-1].tag == "p":
            shut()
        elif stack[-1].tag in ENDS.get(name, ()):
            shut()
            if name == "tr" and stack[-1].tag == "tr":
                shut()
        element = Element(label, name, furniture, doubtful, article)
        if name == "header":  # a page's header, but not the heading of an article
            element.furniture = furniture or not any(e.article for e in stack)
        stack[-1].children.append(element)
        if name not in VOID:
            stack.append(element)
            opened[name] += 1
    flush()
    _restore(root)
    return root


def _preorder(root: Element, furniture: bool = True) -> list[Element]:
    """An element and all inside it in page order, with or without furniture."""
    found, queue = [], [root]
    while queue:
        element = queue.pop()
        if furniture or not element.furniture:
            found.append(element)
            queue += reversed(element.children)
    return found


def _measure(root: Element) -> None:
    """Set sizes and numbers of articles, children before their parents."""
    for e in reversed(_preorder(root)):
        if not e.tag:
            e.size = e.most = len(e.text) - e.linked
            continue
        e.size = sum(c.size for c in e.children if not c.furniture)
        inner = [c for c in e.children if not c.furniture or c.doubtful]
        e.most = sum(c.most for c in inner)
        e.articles = sum(c.article or c.articles for c in inner)


def _outermost(element: Element, wanted: str) -> list[Element]:
    """The outermost elements inside one, in order, that have the flag `wanted`;
    furniture only if it is doubtful and that is wanted."""
    found, queue = [], element.children[::-1]
    while queue:
        inner = queue.pop()
        if getattr(inner, wanted) and (not inner.furniture or wanted == "doubtful"):
            found.append(inner)
        elif not inner.furniture:
            queue += inner.children[::-1]
    return found


def _restore(root: Element) -> None:
    """Clear the furniture flag of doubtful elements around most of a page's text.

    A single marked article counts four times, as it may be short."""

    def weight(element):
        return element.most * (4 if element.article or element.articles == 1 else 1)

    _measure(root)
    at, kept = root, root.size * (4 if len(_outermost(root, "article")) == 1 else 1)
    while doubtful := [e for e in _outermost(at, "doubtful") if e.furniture]:
        at = max(doubtful, key=weight)
        if weight(at) <= kept:
            break
        at.furniture = False
        kept += at.size
    _measure(root)


@dataclass
class Slot:
    """A part of a wrapper: an element with parts of its own, or a text."""

    label: str
    parts: dict[str, Slot] = field(default_factory=dict)
    groups: list[list[str]] = field(default_factory=list)  # labels of the parts in order; longer ones repeat
    text: str | None = None  # the template's own text; None for a slot
    chars: int = 0  # characters seen there, outside links
    seen: int = 0
    parents: int = 0  # of its parent's occurrences, those with such a part
    repeated: bool = False

    def __str__(self) -> str:
        out, queue = [], [self]
        while queue:
            part = queue.pop()
            if isinstance(part, str):
                out.append(part)
                continue
            tag = part.label.split(".")[0]
            inner: list = [(part.text or "#") if part.label == "#" else f"<{part.label}>"]
            for group in part.groups:
                inner += ["("] * (len(group) > 1)
                for label in group:
                    slot = part.parts[label]
                    mark = "+" * (slot.repeated and len(group) == 1) + "?" * (slot.parents < part.seen)
                    inner += ["(", slot, f"){mark}"] if mark else [slot]
                inner += [")+"] * (len(group) > 1)
            queue += reversed(inner + [f"</{tag}>"] * (part.label != "#"))
        return "".join(out)


def fold(groups: list[list[str]]) -> list[list[str]]:
    """Groups in which every label has one place: all between the first and the
    last place of a label becomes one group."""
    last = {label: i for i, group in enumerate(groups) for label in group}
    out, held, end = [], {}, -1
    for i, group in enumerate(groups):
        held.update(dict.fromkeys(group))
        end = max(end, *(last[label] for label in group))
        if i == end:
            out.append(list(held))
            held = {}
    return out


def align(a: list[list[str]], b: list[list[str]]) -> list[list[str]]:
    """One order for two folded ones.

    The longest run of groups that both have in one order is matched; groups of one
    side only go between, and labels left with two places join what is between."""
    place = {label: i for i, group in enumerate(a) for label in group}
    tails, back, ends = [], {}, []  # the longest increasing subsequence of places
    for j, group in enumerate(b):
        i = min((place[label] for label in group if label in place), default=None)
        if i is None:
            continue
        at = bisect_left(tails, i)
        back[j] = (i, ends[at - 1] if at else None)
        tails[at:at + 1] = [i]
        ends[at:at + 1] = [j]
    matched, j = [], ends[-1] if ends else None
    while j is not None:
        matched.append((back[j][0], j))
        j = back[j][1]
    out, i, j = [], 0, 0
    for at_a, at_b in [*reversed(matched), (len(a), len(b))]:
        out += a[i:at_a] + b[j:at_b]
        if at_a < len(a):
            out.append(list(dict.fromkeys(a[at_a] + b[at_b])))
        i, j = at_a + 1, at_b + 1
    return fold(out)


def infer_wrapper(pages: list[str]) -> Slot:
    """The wrapper of a host's pages; copies count once."""
    wrapper = Slot("")
    for page in sorted(set(pages)):
        queue = [(wrapper, parse_page(page))]
        wrapper.seen += 1
        while queue:
            slot, element = queue.pop()
            inner = [c for c in element.children if not c.furniture]
            order = fold([[c.label] for c in inner])
            if slot.groups != order:
                slot.groups = align(slot.groups, order) if slot.groups else order
            for child in inner:
                part = slot.parts.setdefault(child.label, Slot(child.label, text=child.text or None))
                part.seen += 1
                if child.text:
                    part.chars += child.size
                    part.text = part.text if part.text == child.text else None
                if child.children:
                    queue.append((part, child))
            for label in dict.fromkeys(c.label for c in inner):
                slot.parts[label].parents += 1
            for group in order:
                if len(group) > 1 or sum(c.label == group[0] for c in inner) > 1:
                    for label in group:
                        slot.parts[label].repeated = True
    return wrapper


def describe(wrapper: Slot, pages: int) -> dict:
    """What extraction needs of a wrapper: the labels that lead to the main region,
    and the template's own texts.

    The way down ends where no part holds most of the text in slots, and where
    headings or paragraphs with such text lie beside it.  Three different pages must
    agree before a text counts as the template's."""
    slots = [wrapper]
    for slot in slots:
        slots += slot.parts.values()
    volume: dict[int, int] = {}
    for slot in reversed(slots):
        own = slot.chars if slot.text is None else 0
        volume[id(slot)] = own + sum(volume[id(part)] for part in slot.parts.values())

    def beside(part):  # a heading, or text of some weight
        tag = part.label.split(".")[0]
        return volume[id(part)] > 0 if tag in HEADINGS else tag in TEXTUAL | {"#"} and 50 * volume[id(part)] >= volume[id(at)]

    path, at = [], wrapper
    while at.parts:
        most = max(at.parts.values(), key=lambda part: volume[id(part)])
        held = volume[id(most)]
        if not held or 10 * held < 7 * volume[id(at)] or any(map(beside, at.parts.values())):
            break
        path.append(most.label)
        at = most
    texts = {s.text for s in slots if s.text is not None and not s.repeated and s.seen == pages} if pages >= 3 else ()
    return {"article": path, "template": sorted(texts)}


def _find(root: Element, wrapper: dict | None) -> list[Element]:
    """Elements that hold a page's article.

    The wrapper leads to the main region, as long as the page has text there.  An
    article on the way is taken whole.  Articles inside the region are taken instead
    of it if they hold half of its text, a single one a quarter; several with less
    are teasers and left out.  Of a region's own parts, those at its ends go that
    hold the template's texts only; between others, such texts stay."""
    region = [root]
    for label in wrapper["article"] if wrapper else ():
        inner = [c for e in region for c in e.children if c.label == label and not c.furniture]
        if not inner or 4 * sum(e.size for e in inner) < sum(e.size for e in region):
            break
        region = inner
        if all(e.article for e in region):
            return region
    marked = [article for e in region for article in _outermost(e, "article")]
    if marked and (4 if len(marked) == 1 else 2) * sum(e.size for e in marked) >= sum(e.size for e in region):
        return marked
    for teaser in marked if len(marked) > 1 else ():
        teaser.furniture = True
    if not wrapper or len(region) > 1:
        return region
    template = frozenset(wrapper["template"])
    parts = [c for c in region[0].children if not c.furniture]
    stays = TEXTUAL if region[0].tag not in ("page", "html", "body") else frozenset()
    own = [
        i for i, part in enumerate(parts)
        if part.tag in stays or any(e.text and e.text not in template for e in _preorder(part, furniture=False))
    ]
    if not own:
        return []
    first = own[0]
    while first and parts[first - 1].tag in HEADINGS:
        first -= 1
    return parts[first : own[-1] + 1]


@lru_cache(maxsize=1000)
def _described(wrapper: str) -> dict:
    return json.loads(wrapper)


def main_text(page: str | None, wrapper: dict | None = None) -> str:
    """A page's article: its blocks in order, joined by one space."""
    if not page:
        return ""
    found = _find(parse_page(page), wrapper)
    return " ".join(e.text for part in found for e in _preorder(part, furniture=False) if e.text)


def _host(url: Column) -> Column:
    return F.coalesce(F.lower(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)), F.lit(""))


def host_wrappers(
    pages: DataFrame, pages_per_host: int = PAGES_PER_HOST, id_col: str = "page_id", url_col: str = "url",
    html_col: str = "html",
) -> DataFrame:
    """(host, wrapper, expression): a JSON description per host and the wrapper
    itself, from at most `pages_per_host` pages drawn by the hash of their id.

    Pages without a host share the host ''; null pages teach nothing."""
    drawn = Window.partitionBy("host").orderBy("draw")
    sample = (
        pages.where(F.col(html_col).isNotNull())
        .select(_host(F.col(url_col)).alias("host"), F.xxhash64(id_col).alias("draw"), F.col(html_col).alias("page"))
        .withColumn("n", F.row_number().over(drawn)).where(F.col("n") <= pages_per_host)
    )

    def infer(rows: pd.DataFrame) -> pd.DataFrame:
        wrapper = infer_wrapper(list(rows["page"]))
        described = json.dumps(describe(wrapper, rows["page"].nunique()), ensure_ascii=False)
        return pd.DataFrame({"host": rows["host"][:1], "wrapper": described, "expression": str(wrapper)})

    return sample.select("host", "page").groupBy("host").applyInPandas(
        infer, "host string, wrapper string, expression string"
    )


def extract_text(
    pages: DataFrame, wrappers: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html"
) -> DataFrame:
    """(id, url, text): the main text of every page, '' if there is none.

    Every row is read whole, with the wrapper of its host; rows whose host has
    none, repeated rows and null pages get a row each.  Other columns of `pages`
    are not read."""

    @F.pandas_udf("string")
    def text(page: pd.Series, wrapper: pd.Series) -> pd.Series:
        return pd.Series([main_text(p, _described(w) if w else None) for p, w in zip(page, wrapper)], dtype=object)

    known = wrappers.select(F.col("host").alias("__host"), F.col("wrapper").alias("__wrapper"))
    named = pages.select(id_col, url_col, F.col(html_col).alias("__page"), _host(F.col(url_col)).alias("__host"))
    return named.join(known, "__host", "left").select(id_col, url_col, text("__page", "__wrapper").alias("text"))
