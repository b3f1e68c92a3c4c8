"""Extracting the main text of web pages with a style tree for each host.

Pages of one host are built from the same template. Merging their element trees shows what belongs to it:
for every branch (the path of elements from the root) the tree keeps in how many pages it occurs, which
layouts its children take, and which texts stand in it. The importance of a branch is the entropy of both,
normalised to 0..1: a menu that looks and reads the same everywhere has importance 0, the article 1.

A page keeps the text of its article, or of its body where it marks no article, without

* branches that name their own role: menus, headers, footers, sidebars, notices, adverts, forms, comments;
* branches of low importance on their host, and single texts that most of the host's pages repeat, unless
  they are running text of the article: headings, paragraphs, lists, tables and quotations.

Pages with the same main text are one page of the tree, whatever menus and adverts surround it.
"""

from __future__ import annotations

import re
from html import unescape

import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from roadstats.llm.common import attach, read, stored

#: A branch below this importance is template.
MIN_IMPORTANCE = 0.2
#: Template is looked for among what at least this share of a host's pages, and two of them, have in common.
COMMON_SHARE = 0.5
#: Host tables up to this many rows are broadcast, larger ones are joined by shuffle.
BROADCAST_ROWS = 50_000

_TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:[^>=]|=(?:\s*\"[^\"]*\"|\s*'[^']*'|(?!\s*[\"'])))*)>|<[!?][^>]*>", re.S)
_ATTRIBUTE = re.compile(r"\b(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_RAW = {"script", "style", "noscript", "template", "textarea", "svg", "iframe", "object", "title"}
_VOID = {"area", "base", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr", "br"}
_INLINE = set("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
_CLOSES = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
_ASIDE_TAGS = {"nav", "footer", "aside", "form", "menu", "dialog", "button", "select", "head"} | _RAW
#: Words in a class, id or role that name something beside the main text, and others that may stand with them.
_ASIDE_WORDS = set(
    "ad ads advert advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus footer "
    "form masthead menu modal nav navbar navigation newsletter notice notification pagination popup promo promotion related reply "
    "replies search share sharing sidebar signup skip social sponsor sponsored subscribe toolbar widget".split()
)

_PLAIN_WORDS = set(
    "area article articles bar block body bottom box button buttons container content entry footer form global group header holder icons "
    "inline inner item items js left link links list main middle more outer page panel post posts primary right row secondary section site "
    "slot stories sub text thread title top unit up view wrap wrapper".split()
)

#: Elements of running text: what an article says in them may be said in others, too.
_PROSE = set("p h1 h2 h3 h4 h5 h6 li dt dd td th caption figcaption blockquote pre".split())

#: Whole pages are not set aside for a name like "has-sidebar"; an article is if it is a reader's comment.
_ASIDE_WORDS_OF = {"html": set(), "body": set(), "main": set(), "article": {"comment", "comments", "reply"}}


def _names(attributes: str) -> list[list[str]]:
    """The names an element goes by, each cut into its words: ``site-footer`` and ``siteFooter`` into two."""
    values = (first or second or third for _, first, second, third in _ATTRIBUTE.findall(attributes))
    names = (re.findall("[a-z]+", re.sub(r"(?<=[a-z])(?=[A-Z])", "-", name).lower()) for value in values for name in value.split())
    return [name for name in names if name]


def _is_aside(name: list[str], telling: set[str]) -> bool:
    """Whether a name speaks of something beside the main text and of nothing else, unlike ``social-history``."""
    return not telling.isdisjoint(name) and telling.union(_PLAIN_WORDS).issuperset(name)


class Element:
    __slots__ = ("tag", "path", "aside", "main", "children")

    def __init__(self, tag: str, names: list[list[str]], parent: Element | None):
        self.tag = tag
        self.path = f"{parent.path if parent else ''}/{'.'.join([tag, *(word for name in names for word in name)])}"
        in_main = bool(parent and parent.main)
        telling = _ASIDE_WORDS_OF.get(tag, _ASIDE_WORDS)
        self.aside = bool(parent and parent.aside) or tag in _ASIDE_TAGS or (tag == "header" and not in_main) or any(_is_aside(name, telling) for name in names)
        self.main = in_main or tag in ("article", "main") or any("main" in name for name in names)
        self.children: list[str] = []


def blocks(html: str | None) -> tuple[list[tuple[Element, str]], list[Element]]:
    """Text blocks of a page in order, each with the element it stands in, and all block elements."""
    html = html or ""
    root = Element("", [], None)
    stack, elements, found, run = [root], [root], [], []

    def end_block() -> None:
        text = " ".join("".join(run).split())
        run.clear()
        if text:
            found.append((stack[-1], text))

    at = 0
    while token := _TOKEN.search(html, at):
        run.append(unescape(html[at : token.start()]))
        at, tag = token.end(), (token[2] or "").lower()
        if not tag or tag in _INLINE:
            continue
        end_block()
        if token[1]:
            depth = next((depth for depth in range(len(stack) - 1, 0, -1) if stack[depth].tag == tag), None)
            if depth:
                del stack[depth:]
            continue
        if tag == "svg" and token[3].endswith("/"):
            continue
        if tag in _RAW:
            end = re.compile(rf"</{tag}\s*>", re.I).search(html, at)
            at = end.end() if end else len(html)
            continue
        if tag in _VOID:
            continue
        while stack[-1].tag in _CLOSES.get(tag, ()):
            stack.pop()
        element = Element(tag, _names(token[3]), stack[-1])
        stack[-1].children.append(tag)
        stack.append(element)
        elements.append(element)
    run.append(unescape(html[at:]))
    end_block()
    return found, elements


def _hash(*parts: str) -> int:
    return xxhash.xxh3_64_intdigest("\n".join(parts)) - (1 << 63)


_NODE = StructType([StructField("page", LongType()), StructField("branch", LongType()), StructField("layout", LongType()), StructField("text", LongType())])


@F.pandas_udf(ArrayType(_NODE))
def _tree_nodes(pages: pd.Series) -> pd.Series:
    """What a page adds to its host's tree: (page, branch, layout, null) and (page, branch, null, text), each once.

    One more node without a branch stands for the page itself.
    """

    def nodes(html: str) -> list[dict]:
        texts, elements = blocks(html)
        found = {(_hash(e.path), _hash(*e.children), None) for e in elements if e.children}
        found |= {(_hash(e.path), None, _hash(e.path, text)) for e, text in texts if not e.aside}
        page = _hash(_kept_text(texts, elements, set()))
        return [dict(zip(("page", "branch", "layout", "text"), (page, *node))) for node in [(None, None, None), *found]]

    return pd.Series([nodes(html) for html in pages], dtype=object)


def host_of(url: Column) -> Column:
    """Lower-case host name of an address, empty if it has none."""
    return F.coalesce(F.lower(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/:?#]+)", 1)), F.lit(""))


def host_noise(pages: DataFrame) -> DataFrame:
    """One row per host with a template: the branches and single texts that belong to it.

    Pages of a host with the same main text count once. Only what half of the pages share is listed, so a host's lists
    are no longer than twice what one page holds.
    """
    nodes = pages.select(host_of(F.col("url")).alias("host"), F.explode(_tree_nodes("html")).alias("n")).select("host", "n.*").distinct()
    seen = stored(nodes.groupBy("host", "branch", "layout", "text").agg(F.count("*").alias("n")))
    hosts = seen.where("branch is null").select("host", F.col("n").alias("n_pages")).where("n_pages > 1")
    is_text = F.col("text").isNotNull()
    entropy = lambda of: F.log(F.sum(F.when(of, F.col("n")))) - F.sum(F.when(of, F.col("n") * F.log("n"))) / F.sum(F.when(of, F.col("n")))
    branches = seen.groupBy("host", "branch").agg(
        F.coalesce(entropy(is_text), F.lit(0.0)).alias("text_entropy"),
        F.coalesce(entropy(~is_text), F.lit(0.0)).alias("layout_entropy"),
        F.greatest(F.coalesce(F.sum(F.when(is_text, F.col("n"))), F.lit(0)), F.coalesce(F.sum(F.when(~is_text, F.col("n"))), F.lit(0))).alias("n"),
        F.max(is_text).alias("has_text"),
    )
    common = F.col("n") >= F.greatest(COMMON_SHARE * F.col("n_pages"), F.lit(2))
    importance = F.greatest("text_entropy", "layout_entropy") / F.log("n_pages")
    dull = branches.where("has_text").join(hosts, "host").where(common & (importance < MIN_IMPORTANCE)).select("host", F.col("branch").alias("item"))
    repeated = seen.where(is_text).join(hosts, "host").where(common).select("host", F.col("text").alias("item"))
    lists = dull.unionAll(repeated).groupBy("host").agg(F.collect_set("item").alias("items"))
    return lists.join(hosts, "host")


def _kept_text(texts: list[tuple[Element, str]], elements: list[Element], noise: set[int]) -> str:
    has_main = any(element.main and not element.aside for element in elements)
    kept = []
    for element, text in texts:
        if element.aside or (has_main and not element.main):
            continue
        is_prose = element.main and element.tag in _PROSE
        if noise and not is_prose and (_hash(element.path) in noise or _hash(element.path, text) in noise):
            continue
        kept.append(text)
    return " ".join(kept)


@F.pandas_udf(StringType())
def _texts(pages: pd.Series, noise: pd.Series) -> pd.Series:
    return pd.Series([_kept_text(*blocks(html), set() if items is None else set(items)) for html, items in zip(pages, noise)], dtype=object)


def extract_text(pages: DataFrame) -> DataFrame:
    """Main text of every row of ``pages`` (page_id, url, html), with its length in characters.

    Inside a block white space becomes one space, blocks are joined by one. A null or empty html has an
    empty text; pages without a host name form one host; repeated rows count once in the tree and each
    get their text. An empty table gives an empty result.
    """
    noise = stored(host_noise(pages))
    rows = pages.select("page_id", "url", "html", host_of(F.col("url")).alias("host"))
    if noise.count() <= BROADCAST_ROWS:
        rows = rows.join(F.broadcast(noise.select(F.col("host").alias("_host"), "items")), F.col("host") == F.col("_host"), "left")
    else:
        rows = attach(rows, noise, "host", "n_pages", ["page_id", "html"], "template").withColumn("items", F.col("template.items"))
    return rows.select("page_id", "url", _texts("html", "items").alias("text")).withColumn("n_chars", F.length("text").cast("long"))


def main_text(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page."""
    return extract_text(read(spark, folder, "pages"))
