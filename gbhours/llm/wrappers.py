"""Main text of web pages through wrappers inferred for each host.

Pages of a host come from a few templates.  A wrapper is a regular expression
without alternatives over the blocks of a page: fixed elements, optional and
repeated groups, and text slots.  It starts as the first page and is aligned
with one page after another: an element that one side lacks becomes optional,
neighbours of the same kind become a repeated group, and text that differs
becomes a slot.  Each template of a host gets its own wrapper, and the article
is the text in the slots of it that are not page furniture.
"""

from __future__ import annotations

import hashlib
import html
import json
import re
from collections.abc import Iterator
from difflib import SequenceMatcher

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gbhours.llm.tables import read_table
from gbhours.session import materialize, share_package

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|svg|iframe|textarea|select|title)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>|<[!?/][^>]*>",
    re.S | re.I,
)
ATTRIBUTE = re.compile(r"\b(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong "
    "sub sup time tt u var wbr".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track".split())
# A new block of these kinds ends an open one, whose end tag may be left out.
CLOSES = {
    "p": {"p"}, "li": {"li", "p"}, "dt": {"dt", "dd", "p"}, "dd": {"dt", "dd", "p"}, "tr": {"tr", "td", "th", "p"},
    "td": {"td", "th", "p"}, "th": {"td", "th", "p"},
}
ENDS_PARAGRAPH = frozenset(
    "address article aside blockquote details div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header hr main menu nav ol pre section table ul".split()
)
FURNITURE = frozenset("nav footer header aside form menu button dialog head".split())
MARKED = re.compile(
    r"(?:^|[-_\s])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|cookies?|consent|disclaimer|footer|header|menu|modal|nav\w*|"
    r"newsletter|notices?|pagination|popup|promo\w*|related|replies|respond|share|sharing|sidebar|social|sponsor\w*|subscribe|widget)(?:$|[-_\s])",
    re.I,
)
ARTICLE = frozenset(("article", "main"))
WHOLE_PAGE = frozenset(("html", "body"))
#: Different pages that show which text of a template is fixed; two may just hold the same article.
ENOUGH = 3


def _label(tag: str, attributes: str) -> str:
    """The element's kind in wrappers: its tag, marked if it is page furniture by tag, class, id or role.

    Names on html and body tell about the page's layout, such as "has-sidebar", and mark nothing.
    """
    if tag in FURNITURE:
        return f"{tag}!"
    if tag in WHOLE_PAGE:
        return tag
    named = [next(filter(None, value), "") for _, *value in ATTRIBUTE.findall(attributes)] if "=" in attributes else ()
    return f"{tag}!" if any(MARKED.search(name) for name in named) else tag


def text_blocks(page: str | None) -> Iterator[tuple[tuple[str, ...], str]]:
    """(path of block elements, text) for each run of text between block borders, in page order."""
    path: list[str] = []
    parts: list[str] = []
    skipped = 0  # open inline elements that are furniture

    def text() -> str:
        found = " ".join(html.unescape("".join(parts)).split())
        parts.clear()
        return found

    at, page = 0, page or ""
    inline: list[tuple[str, bool]] = []
    for token in TOKEN.finditer(page):
        if token.start() > at and not skipped:
            parts.append(page[at : token.start()])
        at = token.end()
        if not token[3]:
            continue
        tag, closing = token[3].lower(), bool(token[2])
        if tag in INLINE:
            if closing:
                while inline and any(name == tag for name, _ in inline):
                    name, hidden = inline.pop()
                    skipped -= hidden
                    if name == tag:
                        break
            elif "=" in token[4]:
                hidden = _label(tag, token[4]).endswith("!")
                inline.append((tag, hidden))
                skipped += hidden
            continue
        if tag == "br":
            parts.append(" ")
            continue
        if found := text():
            yield tuple(path), found
        inline, skipped = [], 0
        if closing:
            for depth in range(len(path) - 1, -1, -1):
                if path[depth].rstrip("!") == tag:
                    del path[depth:]
                    break
        elif tag not in VOID:
            ended = CLOSES.get(tag, {"p"} if tag in ENDS_PARAGRAPH else set())
            while path and path[-1].rstrip("!") in ended:
                path.pop()
            path.append(_label(tag, token[4]))
    if at < len(page) and not skipped:
        parts.append(page[at:])
    if found := text():
        yield tuple(path), found


def template_of(blocks: list[tuple[tuple[str, ...], str]]) -> str:
    """Where a page holds its main text; pages of a host that agree in it come from one template.

    That is its first article or main element with text, else the element
    whose own blocks hold most text.
    """
    sizes: dict[tuple[str, ...], int] = {}
    for path, text in blocks:
        if any(label.endswith("!") for label in path):
            continue
        for depth, label in enumerate(path, 1):
            if label in ARTICLE:
                return "/".join(path[:depth])
        sizes[path[:-1]] = sizes.get(path[:-1], 0) + len(text)
    return "/".join(min(sizes, key=lambda path: (-sizes[path], path), default=()))


def _digest(text: str) -> str:
    return hashlib.blake2b(text.encode("utf-8", "replace"), digest_size=8).hexdigest()


# A wrapper: [digests of up to ``ENOUGH`` different pages, root node].
# A node: [label, optional, digests of its fixed texts, children]; it stands for one or more neighbours of its kind.
def page_wrapper(blocks: list[tuple[tuple[str, ...], str]]) -> list:
    """The page as a wrapper of its own, in which all text is fixed."""
    root = ["", False, [], []]
    for path, text in blocks:
        node = root
        for label in path:
            if not node[3] or node[3][-1][0] != label:
                node[3].append([label, False, [], []])
            node = node[3][-1]
        node[2].append(_digest(text))
    return [[_digest("\n".join(text for _, text in blocks))], root]


def _align_nodes(one: list, other: list) -> list:
    old, new = one[3], other[3]
    children = []
    for kind, a, b, c, d in SequenceMatcher(None, [x[0] for x in old], [x[0] for x in new], autojunk=False).get_opcodes():
        if kind == "equal":
            children += [_align_nodes(x, y) for x, y in zip(old[a:b], new[c:d], strict=True)]
        else:
            children += [[x[0], True, *x[2:]] for x in (*old[a:b], *new[c:d])]
    folded: list[list] = []
    for child in children:
        if folded and folded[-1][0] == child[0]:
            folded[-1] = _align_nodes(folded[-1], child)
        else:
            folded.append(child)
    return [one[0], one[1] or other[1], sorted({*one[2]} & {*other[2]}), folded]


def align(one: list, other: list) -> list:
    """The smallest wrapper of this kind that matches what either matches."""
    return [sorted({*one[0], *other[0]})[:ENOUGH], _align_nodes(one[1], other[1])]


def article_slots(wrapper: list) -> tuple[list[str], list[str]]:
    """(paths of the elements that hold the article, path and digest of each text in them that is fixed).

    The article is all text below article or main elements that is not in
    furniture.  In templates without these elements it is what varies: text
    counts as fixed if all of at least ``ENOUGH`` different pages have it in
    the same element.
    """
    def walk(node: list, path: tuple, inside: bool, always: bool) -> Iterator[tuple[str, bool, list]]:
        inside, always = inside or node[0] in ARTICLE, always and not node[1]
        yield "/".join(path), inside, node[2] if always and not inside else []
        for child in node[3]:
            if not child[0].endswith("!"):
                yield from walk(child, (*path, child[0]), inside, always)

    pages, root = wrapper
    nodes = list(walk(root, (), False, len(pages) >= ENOUGH))
    marked = any(inside for _, inside, _ in nodes)
    chosen = [(path, fixed) for path, inside, fixed in nodes if inside or not marked]
    return sorted({path for path, _ in chosen}), sorted({f"{path} {text}" for path, fixed in chosen for text in fixed})


def _fold(wrappers: Iterator[str]) -> str:
    """One wrapper for all, aligned in pairs so that each takes part in few alignments."""
    levels: list = []
    for text in wrappers:
        merged, level = json.loads(text), 0
        while level < len(levels) and levels[level] is not None:
            merged, levels[level] = align(levels[level], merged), None
            level += 1
        levels[level:level + 1] = [merged]
    left = [x for x in levels if x is not None]
    merged = left[0]
    for x in left[1:]:
        merged = align(merged, x)
    return json.dumps(merged)


def template_wrappers(pages: DataFrame) -> DataFrame:
    """(host, template, paths, fixed): the article slots of each template, from all its pages.

    Every task aligns its own pages first, and tasks' wrappers meet in two
    steps, so that a host with a third of all pages is no burden to one task.
    """
    def local(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: dict[tuple[str, str], list] = {}
        for batch in batches:
            for host, page in zip(batch["host"], batch["html"], strict=True):
                blocks = list(text_blocks(page))
                key, found = (host, template_of(blocks)), page_wrapper(blocks)
                held[key] = align(held[key], found) if key in held else found
        hosts, templates = ([key[k] for key in held] for k in (0, 1))
        yield pd.DataFrame({"host": hosts, "template": templates, "wrapper": [json.dumps(x) for x in held.values()]}, dtype="str")

    def merged(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"host": [key[0]], "template": [key[1]], "wrapper": [_fold(iter(group["wrapper"]))]})

    def final(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        paths, fixed = article_slots(json.loads(_fold(iter(group["wrapper"]))))
        return pd.DataFrame({"host": [key[0]], "template": [key[1]], "paths": [paths], "fixed": [fixed]})

    parts = pages.select("host", "html").mapInPandas(local, "host string, template string, wrapper string")
    salted = parts.withColumn("part", F.spark_partition_id() % 64).groupBy("host", "template", "part")
    return salted.applyInPandas(merged, "host string, template string, wrapper string").groupBy("host", "template").applyInPandas(
        final, "host string, template string, paths array<string>, fixed array<string>"
    )


def extract_text(pages: DataFrame) -> DataFrame:
    """Adds ``text``, the main text of each page's ``html``; empty for null, empty and textless pages.

    Pages without a host in ``url`` count as one host.  Repeated rows stay.
    """
    share_package(pages.sparkSession)
    host = F.lower(F.coalesce(F.regexp_extract("url", r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//([^/?#]*)", 1), F.lit("")))
    hosted = pages.withColumn("host", host)

    @F.pandas_udf("string")
    def template(page: pd.Series) -> pd.Series:
        return pd.Series([template_of(list(text_blocks(source))) for source in page], dtype="object")

    @F.pandas_udf("string")
    def article(page: pd.Series, paths: pd.Series, fixed: pd.Series) -> pd.Series:
        texts = []
        for source, chosen, same in zip(page, paths, fixed, strict=True):
            wanted, left_out = set(chosen), set(same)
            found = ((text, "/".join(path)) for path, text in text_blocks(source))
            texts.append(" ".join(
                text for text, path in found if path in wanted and not (left_out and f"{path} {_digest(text)}" in left_out)
            ))
        return pd.Series(texts, dtype="object")

    # Marked as not deterministic, so that the join's null filter does not parse every page once more.
    keyed = hosted.withColumn("template", template.asNondeterministic()("html"))
    # Stored first: Spark then knows the size of the wrappers and leaves the pages where they are if these are few.
    joined = keyed.join(materialize(template_wrappers(hosted), "wrappers"), ["host", "template"])
    return joined.withColumn("text", article("html", "paths", "fixed")).select(*pages.columns, "text")


def page_text_report(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page and its length."""
    texts = extract_text(read_table(spark, folder, "pages").select("page_id", "url", "html"))
    return texts.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
