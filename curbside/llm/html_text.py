"""Main text of web pages, found with a site style tree.

Pages of one host share a template.  Merging their element trees shows, for each
branch, on how many pages it stands and in how many ways it varies: in its
presentation (the sequence of child elements) and in its content (the text).  A
branch that looks and reads alike on most pages has low entropy and so low
importance: it is template, and is removed from each page, unless a branch inside
it is not.  Pages of a host that read alike count once, so that copies of a page do
not make it template; only a site that is nothing but copies of one page is judged by them,
and only where an article tells what the main text is.

Elements that are template by their role (navigation, header, footer, adverts,
forms, comments and the like) are always removed, since a host with few pages
tells little.  An article is never removed, even where many pages carry copies of
it; an element that holds one loses only its other parts.

Branches are counted with Spark aggregations, so a host with very many pages is
no special case.  A page is parsed inside a task, twice.
"""

from __future__ import annotations

from html.parser import HTMLParser

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructType

from curbside.session import shared_dir

#: A branch on fewer pages of a host than this is judged only if half of the host's
#: pages have it, and must be the more alike the fewer they are.
FEW_PAGES = 10
#: Share of the greatest possible entropy below which a branch is template.
LEAST_IMPORTANCE = 0.3

VOID = set("area base br col embed hr img input link meta source track wbr".split())
INLINE = set("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span "
             "strong sub sup time tt u var wbr".split())
#: Elements that make up branches; others only hold text.
BRANCHES = set("html body main article section div table ul ol dl blockquote figure details center".split())
ARTICLE = {"article", "main"}
#: Elements that a page shows as a control or not at all, with all they hold.
UNREAD_TAGS = set("head title script style noscript template button select textarea iframe object svg".split())
#: Names of articles that are not the page's own, if they stand in an element removed by role.
FOREIGN_ARTICLES = set("ad advert comment promo related reply sponsored".split())
TEMPLATE_TAGS = UNREAD_TAGS | set("nav header footer aside form menu dialog".split())
TEMPLATE_NAMES = set("ad ads advert advertisement banner sponsored promo nav navbar navigation menu breadcrumb "
                     "breadcrumbs header footer sidebar aside widget comment comments reply replies notice cookie "
                     "cookies consent newsletter subscribe popup modal share sharing social related".split())
#: Words that only say where such an element stands or what it is made of, as in comment-list.
PLAIN_WORDS = set("area articles bar bottom box block body button buttons container content form global icons inner "
                  "item items left link links list main posts primary right secondary section site slot stories "
                  "top unit wrap wrapper".split())
HEADINGS = {f"h{level}" for level in range(1, 7)}
#: Bytes of templates that are broadcast at most.  Beyond that each is copied for so
#: many parts of its host's pages, so that no task gets all pages of a host.
BROADCAST_BYTES, HOST_PARTS = 32_000_000, 64


def names_template(name: str) -> bool:
    """Whether a class, id or role says that an element is no part of the article.
    ``comment-list`` does; ``share-price`` or ``entry-header`` don't, as their other words have a meaning of their own."""
    words = set(name.replace("_", "-").split("-")) - {""}
    return not words.isdisjoint(TEMPLATE_NAMES) and words <= TEMPLATE_NAMES | PLAIN_WORDS


class Branch:
    """An element that can be removed as a whole.  ``path`` is a digest of the
    tags and names from the root down to it."""

    def __init__(self, path: str, tag: str, parent: "Branch | None", by_role: bool):
        self.path, self.tag, self.parent, self.by_role = path, tag, parent, by_role
        self.removed = by_role or (parent is not None and parent.removed)
        self.unread = tag in UNREAD_TAGS or (parent is not None and parent.unread)
        self.children: list[str] = []
        self.text: list[str] = []
        self.article = self.frame = False

    @property
    def judged(self) -> bool:
        """Whether a site's statistics may remove it."""
        return not (self.removed or self.article or self.tag in ("", "html", "body"))


class PageParser(HTMLParser):
    """Collects a page's branches and its text with the branch of each part."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        root = Branch("", "", None, False)
        self.branches, self.open, self.parts = [root], [("", root)], []

    def handle_starttag(self, tag, attrs):
        branch = self.open[-1][1]
        branch.children.append(tag)
        if tag not in INLINE:
            self.parts.append((branch, " "))
        if tag in VOID:
            return
        telling = ("class", "role") if tag in HEADINGS else ("class", "id", "role")  # a heading's id repeats its text
        names = " ".join(value or "" for name, value in attrs if name in telling).lower()
        words = set(names.replace("-", " ").replace("_", " ").split())
        by_role = tag in TEMPLATE_TAGS or (tag not in ARTICLE | {"html", "body"} and any(map(names_template, names.split())))
        if tag in BRANCHES or by_role:
            path = xxhash.xxh64_hexdigest(f"{branch.path}/{tag}.{names}")
            branch = Branch(path, tag, branch, by_role)
            branch.frame = not TEMPLATE_NAMES.isdisjoint(words) and tag not in ARTICLE | {"html", "body"}
            self.branches.append(branch)
            if tag in ARTICLE and not branch.unread and not (branch.removed and words & FOREIGN_ARTICLES):
                branch.removed = False
                above = branch
                while above and not above.article:
                    above.article, above = True, above.parent
        self.open.append((tag, branch))

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag not in VOID:
            self.handle_endtag(tag)

    def handle_endtag(self, tag):
        if tag not in INLINE:
            self.parts.append((self.open[-1][1], " "))
        for k in range(len(self.open) - 1, 0, -1):
            if self.open[k][0] == tag:
                del self.open[k:]
                return
            if tag in INLINE and self.open[k][0] not in INLINE:
                return

    def handle_data(self, data):
        self.parts.append((self.open[-1][1], data))
        self.open[-1][1].text.append(data)


def parsed(html: str | None) -> PageParser:
    parser = PageParser()
    parser.feed(html or "")
    parser.close()
    for branch in parser.branches[1:]:  # a page's frame, such as has-sidebar, keeps the article only
        own = branch.tag in ARTICLE and branch.article
        branch.removed |= branch.frame and branch.article or branch.parent.removed and not own
    if not kept_text(parser):
        unwrap(parser.branches)
    return parser


def kept_text(page: PageParser) -> str:
    """The text of the branches that are not removed: white space within a block
    is one space, as is the border between blocks."""
    return " ".join("".join(text for branch, text in page.parts if not branch.removed).split())


def unwrap(branches: list[Branch]) -> None:
    """For a page whose whole text stands in elements removed by role: a form or
    named element around other branches is the page's frame, and stays."""
    frames = {id(b.parent) for b in branches[1:] if not b.by_role and b.parent.by_role
              and not b.parent.parent.removed and b.parent.tag not in TEMPLATE_TAGS - {"form"}}
    for branch in branches[1:]:
        branch.removed = id(branch) not in frames and (branch.by_role or branch.parent.removed)


def hashed(parts: list[str]) -> int:
    return xxhash.xxh64_intdigest(" ".join(parts)) >> 1


def page_branches(html: str | None) -> list[tuple[str, int, int, int, int]]:
    """(path, presentation, content, page, articles) for each path on a page: hashes of
    the child elements, of all text below, and of the page's text, and 1 if the page
    has an article, else 0.  Equal paths of one page count as one branch.  The empty path stands for the page."""
    page = parsed(html)
    whole = hashed([kept_text(page)])
    found: dict[str, tuple[list[str], list[str]]] = {"": ([], [])}
    for branch in reversed(page.branches):
        if branch.judged:
            branch.parent.text.append(str(hashed(branch.text)))
            children, text = found.setdefault(branch.path, ([], []))
            children += branch.children
            text += branch.text
    return [(path, hashed(children), hashed(text), whole, int(page.branches[0].article)) for path, (children, text) in found.items()]


def main_text(html: str | None, template: set[str]) -> str:
    """The text outside template branches.  A branch stays if one inside it has
    text and is not template."""
    page = parsed(html)
    needed = set()
    for branch in reversed(page.branches[1:]):
        if id(branch) in needed or (not branch.removed and branch.path not in template and "".join(branch.text).strip()):
            needed.add(id(branch.parent))
    dropped = set()
    for branch in page.branches[1:]:
        if id(branch.parent) in dropped or (branch.judged and branch.path in template and id(branch) not in needed):
            dropped.add(id(branch))
            branch.removed = True
    return kept_text(page)


BRANCH_ROWS = ArrayType(StructType().add("path", StringType()).add("presentation", LongType())
                        .add("content", LongType()).add("page", LongType()).add("articles", LongType()))


@F.arrow_udf(BRANCH_ROWS)
def branches_of(pages: pa.Array) -> pa.Array:
    keys = ("path", "presentation", "content", "page", "articles")
    kind = pa.list_(pa.struct([("path", pa.string()), *((key, pa.int64()) for key in keys[1:])]))
    return pa.array([[dict(zip(keys, b)) for b in page_branches(page.as_py())] for page in pages], kind)


@F.arrow_udf(StringType())
def text_of(pages: pa.Array, templates: pa.Array) -> pa.Array:
    return pa.array([main_text(page.as_py(), set(template.as_py() or ())) for page, template
                     in zip(pages, templates)], pa.string())


def site_templates(pages: DataFrame) -> DataFrame:
    """(host, template): the paths of low importance on each host.  Each stands
    on several pages, so there are far fewer than branches."""
    branches = (pages.select("host", F.inline(branches_of("html"))).groupBy("host", "path", "page")
                     .agg(F.min("presentation").alias("presentation"), F.min("content").alias("content"),
                          F.sum("articles").alias("articles")))
    kinds = F.array(F.struct(F.lit("presentation").alias("kind"), F.col("presentation").alias("look")),
                    F.struct(F.lit("content").alias("kind"), F.col("content").alias("look")))
    looks = (branches.select("host", "path", "articles", F.inline(kinds)).groupBy("host", "path", "kind", "look")
                     .agg(F.count("*").alias("n"), F.sum("articles").alias("articles")))
    pages_with = F.sum("n")
    entropy = F.log(pages_with) - F.sum(F.col("n") * F.log("n")) / pages_with
    judged = (looks.groupBy("host", "path", "kind")
                   .agg(pages_with.alias("pages"), entropy.alias("entropy"), F.sum("articles").alias("articles"))
                   .groupBy("host", "path")
                   .agg(F.max("pages").alias("pages"), F.max("articles").alias("articles"),
                        F.avg(F.when(F.col("pages") > 1, F.col("entropy") / F.log("pages")).otherwise(0)).alias("importance")))
    enough = (F.col("pages") > 1) | (F.col("articles") >= FEW_PAGES)
    least = LEAST_IMPORTANCE * F.least(F.lit(1.0), F.col("pages") / FEW_PAGES)
    alike = enough & (F.col("importance") < least) & (F.col("path") != "")
    known = lambda branch: (branch["pages"] >= FEW_PAGES) | (2 * branch["pages"] >= F.col("site")) & (
        (branch["pages"] > 1) | (F.col("site") == 1))
    return (judged.groupBy("host").agg(F.max("pages").alias("site"),
                                       F.collect_list(F.when(alike, F.struct("path", "pages"))).alias("alike"))
                  .select("host", F.filter("alike", known)["path"].alias("template"))
                  .where(F.size("template") > 0))


def extract_text(pages: DataFrame) -> DataFrame:
    """Pages (url, html, ...) with ``text``, their main text.

    A null or empty page has an empty text.  Pages whose url has no host are
    taken as one site.  Repeated pages are kept.
    """
    host = F.coalesce(F.lower(F.try_parse_url("url", F.lit("HOST"))), F.lit(""))
    page = pages.select(F.struct(*[pages[c] for c in pages.columns]).alias("page"), host.alias("host"), "html")
    shared_dir(pages.sparkSession)
    templates = site_templates(page).checkpoint()
    size = templates.agg(F.sum(F.length("host") + 16 * F.size("template"))).first()[0] or 0
    if size <= BROADCAST_BYTES:
        joined = page.join(F.broadcast(templates), "host", "left")
    else:
        part = F.pmod(F.xxhash64("html"), F.lit(HOST_PARTS)).cast("int")
        copies = templates.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(HOST_PARTS - 1))))
        joined = page.withColumn("part", part).join(copies, ["host", "part"], "left")
    return joined.select("page", text_of("html", "template").alias("text"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page."""
    pages = spark.read.parquet(f"{tables_dir}/pages.parquet")
    return extract_text(pages).select("page.page_id", "page.url", "text", F.length("text").cast("long").alias("n_chars"))
