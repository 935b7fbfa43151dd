"""Main text of web pages by the template that pages of a host share.

Pages of one host come from few templates. Containers (by their path from the root) and
blocks of text are tokens. In how many pages of the host a token stands, compared with the
container around it, tells the template's texts from those of the pages: notices, labels
and adverts that come with nearly every page are removed. The article stands in the
outermost container that holds most of the remaining text and no other part of the page;
all its free text is kept. Hosts of few pages are judged page by page.

Pages with equal text count once, so copies of an article don't make it a template. Tokens
are counted before they are gathered, so a host with a third of all pages costs each task
one row per token.
"""

from __future__ import annotations

import html as references
import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattframe.llm.shared import durable
from wattframe.session import read_table
from wattframe.workers import ship_by_value

ship_by_value(__name__)

TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*)>|<[!?][^>]*>""", re.S)
ATTRIBUTE = re.compile(r"""(?:^|\s)(class|id|role|hidden|aria-hidden)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""", re.I)
SPACE = re.compile(r"\s+")
# Elements whose content is no text of the page, up to their end tag.
SKIPPED = {
    name: re.compile(f"</{name}(?=[\\s/>])", re.I)
    for name in ("script", "style", "noscript", "template", "svg", "iframe", "textarea", "select", "title", "object", "canvas")
}
# Elements that hold parts of a page, and those of them that never hold its main text.
CONTAINERS = {"body", "div", "section", "article", "main", "nav", "header", "footer", "aside", "form", "table", "ul", "ol", "dl", "figure", "dialog", "menu"}
ASIDE = {"nav", "footer", "aside", "dialog", "menu", "button"}
# Elements that begin and end a block of text besides the containers.
BLOCKS = {"p", "h1", "h2", "h3", "h4", "h5", "h6", "li", "dt", "dd", "tr", "td", "th", "caption", "figcaption", "pre", "blockquote", "address", "hr", "head", "html", "center", "details", "summary"}
# Words in a container's class, id or role that hint at something other than the article.
MARKED = re.compile(
    r"(?:^|[\s_-])(?:ad|ads|adv|advert|adverts|advertisement|advertising|banner|sponsor|sponsored|promo|promotion|nav|navbar|navigation|menu|breadcrumb|breadcrumbs"
    r"|header|masthead|footer|sidebar|side|widget|related|recommended|share|sharing|social|comment|comments|reply|replies|respond|disqus|cookie|cookies|consent|gdpr"
    r"|notice|notices|notification|alert|popup|modal|overlay|newsletter|subscribe|subscription|signup|login|search|pagination|pager|contentinfo|complementary)(?:$|[\s_-]|\d)",
    re.I,
)
HINT = "\0"  # ends the path of a container with such a hint
LITTLE = 1000  # characters of text up to which a hint counts
MOST_OF = 0.6  # share of the free text that a container must hold to be the article's without those beside it
NEARLY_ALL = 0.8  # share of a container's pages in which a text of the template stands
LEAST_PAGES = 3
LEAST_SHARE = 0.1  # of the host's pages in which a part of a template must stand


class Block(NamedTuple):
    """A block of text: the path of containers around it, whether it can be main text, and whether it is a title."""

    path: str
    usable: bool
    title: bool
    text: str


def blocks(page: str) -> list[Block]:
    """Text blocks in page order."""
    out: list[Block] = []
    title = False
    stack: list[tuple[str, str, bool]] = [("", "", True)]
    held: list[str] = []
    at = 0

    def close() -> None:
        text = SPACE.sub(" ", references.unescape("".join(held))).strip()
        if text:
            out.append(Block(stack[-1][1], stack[-1][2], title, text))
        held.clear()

    while tag := TAG.search(page, at):
        held.append(page[at : tag.start()])
        at = tag.end()
        name = (tag[2] or "").lower()
        if name in SKIPPED:
            if not tag[1] and not tag[3].endswith("/"):
                end = SKIPPED[name].search(page, at)
                at = end.start() if end else len(page)
        elif name == "br":
            held.append(" ")
        elif name in CONTAINERS:
            close()
            if tag[1]:
                depth = next((i for i in range(len(stack) - 1, 0, -1) if stack[i][0] == name), 0)
                if depth:
                    del stack[depth:]
            elif not tag[3].endswith("/"):
                marks = {m[1].lower(): m[2] or m[3] or m[4] or "" for m in ATTRIBUTE.finditer(tag[3])}
                label = " ".join(marks.get(k, "") for k in ("class", "id", "role"))
                free = stack[-1][2] and name not in ASIDE and "hidden" not in marks and marks.get("aria-hidden") != "true"
                hinted = name == "form" or (name != "body" and MARKED.search(label)) or (name == "header" and "/article" not in stack[-1][1] and "/main" not in stack[-1][1])
                shown = f"/{name}" + (f".{marks['class'].replace('/', '|')}" if marks.get("class") else "")
                stack.append((name, stack[-1][1] + shown + (HINT if hinted else ""), free))
        elif name in BLOCKS:
            close()
            title = name == "h1" and not tag[1]
    held.append(page[at:])
    close()
    return without_hinted(out)


def without_hinted(found: list[Block]) -> list[Block]:
    """Rule out the text of containers with a hint, except those that hold a title, an article or most of a long page."""
    sizes, kept, total = Counter(), set(), 0
    for block in found:
        if block.usable:
            total += len(block.text)
            if HINT in block.path:
                around = [path for path in containers_of(block.path) if path.endswith(HINT)]
                sizes.update(dict.fromkeys(around, len(block.text)))
                kept.update(path for path in around if block.title or "/article" in block.path[len(path) :] or "/main" in block.path[len(path) :])
    ruled_out = {path for path, size in sizes.items() if path not in kept and (size <= LITTLE or size < MOST_OF * total)}
    return [block._replace(usable=block.usable and ruled_out.isdisjoint(containers_of(block.path))) for block in found] if ruled_out else found


def containers_of(path: str) -> list[str]:
    """A container's path and those of all containers around it, the outermost first."""
    return [path[:at] for at, c in enumerate(path) if c == "/" and at] + [path] * bool(path)


def slot_of(free: list[Block], others: set[str], sizes: dict[str, float]) -> str:
    """Path of the outermost container that holds the article without the page's other parts.

    ``free`` are the blocks that may be the article's, ``others`` all containers around
    the remaining ones, ``sizes`` how much text containers usually hold. What stands beside
    the largest container is left out only if it comes with other parts of the page, or if
    the largest one is declared as the article; a title is never left out.
    """
    slot = ""
    while not slot.rpartition("/")[2].startswith("article"):
        inside, titled = Counter(), set()
        for block in free:
            if f"{block.path}/".startswith(f"{slot}/"):
                end = block.path.find("/", len(slot) + 1)
                part = block.path if end < 0 else block.path[:end]
                inside[part] += len(block.text)
                if block.title:
                    titled.add(part)
        if not inside or slot in inside:
            break
        usual = {part: sizes.get(part, size) for part, size in inside.items()}
        best = max(usual, key=lambda part: (usual[part], part))
        declared = best.rpartition("/")[2].startswith(("article", "main"))
        beside = usual.keys() - {best}
        if beside and (usual[best] < MOST_OF * sum(usual.values()) or beside & titled or not (declared or beside <= others)):
            break
        slot = best
    return slot


def token(path: str, text: str) -> int:
    return xxhash.xxh3_64_intdigest(f"{path}\n{text}") >> 1


def main_text(page: str | None, repeated: set[int], sizes: dict[str, float]) -> str:
    """The free blocks in the page's article slot, without the host's repeated texts."""
    found = blocks(page or "")
    if repeated:
        found = [block._replace(usable=block.usable and token(block.path, block.text) not in repeated) for block in found]
    free = [block for block in found if block.usable]
    others = {path for block in found if not block.usable for path in containers_of(block.path)}
    slot = slot_of(free, others, sizes)
    return "\n\n".join(block.text for block in free if f"{block.path}/".startswith(f"{slot}/"))


def tokens(pages: DataFrame) -> DataFrame:
    """Containers and texts of each page: ``token`` is 0 for a container and for the page itself, which has no path.

    Pages with the same free text have the same ``page``.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows: list[tuple] = []
            for host, page in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                sizes = Counter()
                for block in blocks(page or ""):
                    if block.usable:
                        sizes[block.path, token(block.path, block.text)] += len(block.text)
                        for path in ["", *containers_of(block.path)]:
                            sizes[path, 0] += len(block.text)
                number = xxhash.xxh3_64_intdigest(" ".join(str(text) for _, text in sizes)) >> 1
                rows += [(host, path, text, number, size) for (path, text), size in sizes.items()]
            kinds = {"host": pa.string(), "path": pa.string(), "token": pa.int64(), "page": pa.int64(), "size": pa.int64()}
            yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], kind) for i, kind in enumerate(kinds.values())], [*kinds])

    return pages.mapInArrow(run, "host string, path string, token long, page long, size long")


def template_of(found: list[dict]) -> tuple[list[int], dict[str, float]]:
    """Repeated texts of a host, and how much other text its containers usually hold.

    A text belongs to the template if it stands in nearly all pages that have the
    container around it. Containers that hold nothing but repeated texts tell nothing, as
    they may come with copies of one article; the next one around them counts then. Where
    repeated texts are most of the text, they are the article: such pages are near copies.
    """
    pages = {t["path"]: t["pages"] for t in found if not t["token"]}
    whole = {t["path"]: t["size"] for t in found if not t["token"]}
    texts, sizes, varied = [t for t in found if t["token"]], Counter(whole), Counter(whole)
    for t in texts:
        varied.subtract(dict.fromkeys(["", *containers_of(t["path"])], t["size"]))
    candidates = defaultdict(list)
    for t in texts:
        around = next((path for path in reversed(containers_of(t["path"])) if varied[path] > 0), "")
        if t["pages"] >= NEARLY_ALL * pages[around]:
            candidates[around].append(t)
    repeated = []
    for around, held in candidates.items():
        if sum(t["size"] for t in held) < MOST_OF * whole[around]:
            for t in held:
                repeated.append(t["token"])
                sizes.subtract(dict.fromkeys(["", *containers_of(t["path"])], t["size"]))
    return repeated, {path: sizes[path] / n for path, n in pages.items() if path}


def host_templates(pages: DataFrame) -> DataFrame:
    """The template of each host: ``host``, ``repeated`` texts and ``sizes`` of containers."""
    once = tokens(pages).groupBy("host", "path", "token", "page").agg(F.max("size").alias("size"))
    found = durable(once.groupBy("host", "path", "token").agg(F.count("*").alias("pages"), F.sum("size").alias("size")).where(F.col("pages") >= LEAST_PAGES))
    most = found.where("path = '' and token = 0").select("host", F.col("pages").alias("most"))
    # At most 1 / LEAST_SHARE times the tokens of an average page are left for a host.
    common = found.join(most, "host").where(F.col("pages") >= LEAST_SHARE * F.col("most"))
    listed = common.groupBy("host").agg(F.collect_list(F.struct("path", "token", "pages", "size")).alias("found"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            templates = [template_of(found) for found in batch.column(1).to_pylist()]
            repeated = pa.array([r for r, _ in templates], pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([batch.column(0), repeated, pa.array([[*s.items()] for _, s in templates], pa.map_(pa.string(), pa.float64()))], ["host", "repeated", "sizes"])

    return listed.mapInArrow(run, "host string, repeated array<long>, sizes map<string,double>")


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Main text of every page.

    ``pages`` needs ``page_id``, ``url`` and ``html``; other columns are ignored. Returns
    ``page_id``, ``url`` and ``text``: the blocks of the article, white space inside a
    block as one space, joined by blank lines. Character references are decoded. Null and
    empty pages and pages without main text give an empty text. Pages without a url count
    as one host. Repeated rows are extracted repeatedly.
    """
    host = F.coalesce(F.lower(F.regexp_extract("url", r"^[a-zA-Z][a-zA-Z0-9+.-]*://([^/?#:]*)", 1)), F.lit(""))
    hosted = pages.select("page_id", "url", "html", host.alias("host"))
    templates = durable(host_templates(hosted.select("host", "html")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                part = batch.slice(at, 512)
                texts = [main_text(page, set(repeated or []), dict(sizes or [])) for page, repeated, sizes in zip(*(part.column(i).to_pylist() for i in (2, 3, 4)), strict=True)]
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), pa.array(texts, pa.string())], ["page_id", "url", "text"])

    joined = hosted.join(small(templates), "host", "left").select(F.col("page_id").cast("long"), F.col("url").cast("string"), "html", "repeated", "sizes")
    return joined.mapInArrow(run, "page_id long, url string, text string")


def small(templates: DataFrame, most_bytes: int = 32 << 20) -> DataFrame:
    """Send the hosts' templates to every task if they are small; otherwise the join moves the pages."""
    size = templates.agg(F.sum(F.length("host") + F.length(F.array_join(F.map_keys("sizes"), " ")) + 16 * F.size("sizes") + 8 * F.size("repeated") + 64)).first()[0] or 0
    return F.broadcast(templates) if size <= most_bytes else templates


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Main text of all pages with its length."""
    return extract_main_text(read_table(spark, sf_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))
