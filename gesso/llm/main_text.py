"""Main text of web pages through paths that a host's pages agree on.

Every page scores its containers by the text they hold outside links. Its best
container's path of tags and classes, with numbers taken out, is one vote for
its host. The votes are counted in Spark, and every page is then extracted
again through its host's winning path, so that an odd page follows its
siblings. Pages without that path, and pages without a host, use their own best.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gesso.llm.common import prepare

CONTAINERS = {"html", "body", "main", "article", "section", "div", "td", "table"}
# Elements that never hold an article's text.
LEFT_OUT = {"head", "nav", "footer", "aside", "form", "noscript", "template", "iframe", "svg",
            "button", "select", "object", "canvas", "dialog", "menu", "header"}
# Elements inside a line of text; any other tag ends a block.
INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font",
          "i", "ins", "kbd", "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong",
          "sub", "sup", "time", "tt", "u", "var", "wbr"}
# Words in a class, id or role that mark what surrounds an article.
SURROUNDINGS = regex.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|nav\w*|menu|sidebar|breadcrumbs?|"
    r"footer|cookies?|consent|notices?|popup|modal|newsletter|subscribe|share|sharing|social|"
    r"related|comments?|replies|respond|pagination|login|complementary|contentinfo|search)"
    r"(?=$|[\s_-])", regex.I)
_TAG = regex.compile(
    r"<!--.*?(?:-->|$)|<(script|style|textarea|title)\b[^>]*+>.*?(?:</\1\s*>|$)|"
    r"""<(/?)([a-z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*'|["'])*?)>|<[!?][^>]*+>""",
    regex.I | regex.S)
_ATTRIBUTE = regex.compile(
    r"""([^\s=/"']+)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""")


def pieces(html: str) -> Iterator[tuple[tuple[str, ...], str, bool]]:
    """The page's text outside surroundings: (paths of its containers, text, inside a link).

    The ends of blocks come as single spaces. Unclosed elements end with their parents.
    """
    stack: list[tuple[str, str, bool]] = [("", "", False)]  # tag, path, left out
    paths: tuple[str, ...] = ()
    link, at = False, 0
    for tag in _TAG.finditer(html):
        if tag.start() > at and not stack[-1][2]:
            yield paths, unescape(html[at:tag.start()]), link
        at = tag.end()
        name = (tag[3] or "").lower()
        if name == "a":
            link = not tag[2]
        if not name or name in INLINE:
            continue
        yield paths, " ", False
        if name not in CONTAINERS and name not in LEFT_OUT and "=" not in (tag[4] or ""):
            if not tag[2] or all(x[0] != name for x in stack):
                continue
        if tag[2]:
            opened = next((i for i in range(len(stack) - 1, 0, -1) if stack[i][0] == name), 0)
            if opened:
                del stack[opened:]
                paths = tuple(x[1] for x in stack[1:] if x[1])
            continue
        marks = {a.lower(): b or c or d for a, b, c, d in _ATTRIBUTE.findall(tag[4] or "")}
        inside = any(x[0] in ("article", "main") for x in stack)
        out = (stack[-1][2] or (name in LEFT_OUT and not (name == "header" and inside))
               or name not in ("html", "body", "main", "article") and bool(SURROUNDINGS.search(
                   " ".join(marks.get(x, "") for x in ("class", "id", "role")))))
        if name in CONTAINERS:
            classes = regex.sub(r"\d+", "", marks.get("class", "")).split()
            path = f"{stack[-1][1]}>{'.'.join([name, *sorted(classes)])}"
            stack.append((name, path, out))
            paths = (*paths, path)
        elif out and name not in ("input", "img", "hr", "br", "meta", "link"):
            stack.append((name, stack[-1][1], True))
    if at < len(html) and not stack[-1][2]:
        yield paths, unescape(html[at:]), link


def best_path(found: list[tuple[tuple[str, ...], str, bool]]) -> str | None:
    """The path of the container with the highest score, the outermost of equals.

    Text counts fully for its own container and nine tenths as much with each
    container further out; text of links counts against it. Article and main
    elements count double. Headings and short blocks beside the best container
    belong to it: see ``widened``.
    """
    own: dict[tuple[str, ...], int] = defaultdict(int)
    for paths, text, link in found:
        own[paths] += -len(text) if link else len(text.strip())
    scores: dict[str, float] = defaultdict(float)
    for paths, n in own.items():
        for depth, path in enumerate(reversed(paths)):
            double = path.rpartition(">")[2].split(".")[0] in ("article", "main")
            scores[path] += n * 0.9 ** depth * (1 + double)
    best = max(scores, key=lambda x: (scores[x], -len(x), x), default=None)
    return best and widened(best, found)


def widened(path: str, found: list[tuple[tuple[str, ...], str, bool]]) -> str:
    """The outermost parent that adds text to a path but no links.

    An article or main element is never left. Other containers directly in the
    page's body are taken for something else than the article.
    """
    kind = lambda x: x.rpartition(">")[2].split(".")[0]
    parents = next(x[:x.index(path)] for x, *_ in found if path in x)
    inner = path
    for parent in reversed(parents):
        if kind(inner) in ("article", "main"):
            break
        added = [(x, link) for x, text, link in found
                 if parent in x and inner not in x and text.strip()]
        if any(link or kind(parent) in ("html", "body") and x[-1] != parent for x, link in added):
            break
        inner = parent
        if added:
            path = parent
    return path


def main_text(html: str | None, path: str | None = None) -> str:
    """The text below a path, or below the page's own best path if it lacks that one."""
    found = list(pieces(html or ""))
    if path is None or not any(path in paths for paths, *_ in found):
        path = best_path(found)
    return " ".join("".join(text for paths, text, _ in found
                            if path is None or path in paths).split())


def host_of(url: Column) -> Column:
    return F.nullif(F.lower(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/:?#]+)", 1)),
                    F.lit(""))


def host_paths(pages: DataFrame) -> DataFrame:
    """(host, path): the path with the most votes among each host's pages."""
    @F.arrow_udf("string")
    def voted(html: pa.Array) -> pa.Array:
        return pa.array([best_path(list(pieces(x or ""))) for x in html.to_pylist()], pa.string())

    votes = (pages.select(host_of(F.col("url")).alias("host"), voted("html").alias("path"))
             .where("host is not null and path is not null")
             .groupBy("host", "path").agg(F.count("*").alias("n")))
    return votes.groupBy("host").agg(F.max_by("path", F.struct("n", "path")).alias("path"))


def extract_main_text(pages: DataFrame, spread: int = 32) -> DataFrame:
    """(page_id, url, text) with the main text of every page; a null page has an empty text.

    Each host's path is copied ``spread`` times and its pages are dealt over the
    copies, so that a host with a large share of all pages is no single task.
    """
    prepare(pages.sparkSession)

    @F.arrow_udf("string")
    def extracted(html: pa.Array, path: pa.Array) -> pa.Array:
        return pa.array([main_text(x, p) for x, p in
                         zip(html.to_pylist(), path.to_pylist(), strict=True)], pa.string())

    own = pages.select("page_id", "url", "html")
    paths = host_paths(own).withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(spread - 1))))
    part = F.pmod(F.xxhash64("page_id", "url"), F.lit(spread)).cast("int")
    return (own.withColumn("host", host_of(F.col("url"))).withColumn("part", part)
            .join(paths, ["host", "part"], "left")
            .select("page_id", "url", extracted("html", "path").alias("text")))


def extract_main_text_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The main text of every page and its length in characters."""
    found = extract_main_text(spark.read.parquet(f"{source_dir}/pages.parquet"))
    return found.withColumn("n_chars", F.char_length("text").cast("long"))
