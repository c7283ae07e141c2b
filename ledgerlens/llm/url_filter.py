"""Allow and block rules for web pages, carried over to the other addresses of a page."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.columns import make_room
from ledgerlens.operators.components import connected_components
from ledgerlens.sources.tables import read_table

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class Rule:
    """Applies to ``host`` with all its subdomains where the path starts with ``path``."""

    host: str
    path: str
    verdict: str

    @property
    def name(self) -> str:
        return self.host + self.path


RULES = (
    Rule("org", "/", "allow"),
    Rule("example.org", "/es/", "block"),
    Rule("example.org", "/en/1", "block"),
    Rule("com", "/fr/", "allow"),
    Rule("com", "/de/", "block"),
)


def host_of(url: Column) -> Column:
    """Text between the first ``://`` and the next ``/``, ``?`` or ``#``, with A-Z in lower case."""
    return F.coalesce(F.translate(F.regexp_extract(url, r"^(?s).*?://([^/?#]*)", 1), UPPER, LOWER), F.lit(""))


def path_of(url: Column) -> Column:
    """Text from the end of the host up to a ``?`` or ``#``."""
    return F.coalesce(F.regexp_extract(url, r"^(?s).*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def longest_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """Name of the longest rule that fits, or null."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r.name), r.name)):
        fits = (F.concat(F.lit("."), host).endswith("." + rule.host)) & path.startswith(rule.path)
        found = F.when(fits, F.lit(rule.name)).otherwise(found)
    return found


def declared_links(pages: DataFrame, url: str = "url", html: str = "html") -> DataFrame:
    """Edges (url, target) that pages state themselves: canonical links and refresh redirects.

    Targets without a scheme that start with one slash are completed with the
    page's own scheme and host; other relative targets name no page and are left out.
    """
    canonical = F.regexp_extract(html, r"""(?i)<link\b(?=[^>]*\brel=["']?canonical\b)[^>]*\bhref=["']?([^"'\s>]+)""", 1)
    refresh = F.regexp_extract(
        html, r"""(?i)<meta\b(?=[^>]*\bhttp-equiv=["']?refresh\b)[^>]*\burl=["']?([^"'\s>]+)""", 1)
    target = F.explode(F.array(canonical, refresh))
    site = F.regexp_extract(url, r"^(?s)(.*?://[^/?#]*)", 1)
    return (pages.select(F.col(url).alias("url"), site.alias("_site"), target.alias("_target"))
            .select("url", F.when(F.col("_target").rlike(r"^/(?!/)"), F.concat("_site", "_target"))
                    .otherwise(F.col("_target")).alias("target"))
            .where(F.col("target").contains("://")))


def address_variants(pages: DataFrame, url: str = "url") -> DataFrame:
    """Edges (url, target) from each address to the plain address that its server redirects to.

    The plain address uses https, has no ``www.`` or ``m.`` prefix, query,
    fragment, ``.html`` ending or closing slash.
    """
    host = F.regexp_replace(host_of(F.col(url)), r"^(www|m)\.", "")
    path = F.regexp_replace(path_of(F.col(url)), r"(\.html|/)$", "")
    return (pages.where(F.col(url).contains("://"))
            .select(F.col(url).alias("url"), F.concat(F.lit("https://"), host, path).alias("target")))


def judge_urls(pages: DataFrame, links: DataFrame, rules: Sequence[Rule] = RULES, url: str = "url") -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict`` and ``inherited`` to every page.

    ``links`` holds redirect and canonical-link edges (``url``, ``target``).
    Addresses joined by links form one group. A page with a rule of its own
    keeps that verdict. Any other page is blocked if its group has a blocked
    address and no explicitly allowed one, and is allowed otherwise.

    A null address, or one without ``://``, has an empty host and path, no rule
    and no group, so it is allowed. Repeated addresses each keep their row.
    Columns of ``pages`` with the names of added ones are replaced.
    """
    given = pages.drop("host", "path", "rule", "verdict", "inherited")
    pages = make_room(given, "_alias")
    verdict_of = F.create_map(*[F.lit(x) for r in rules for x in (r.name, r.verdict)]) if rules else None

    def own(address: str) -> tuple[Column, Column]:
        rule = longest_rule(host_of(F.col(address)), path_of(F.col(address)), rules)
        return rule, verdict_of[rule] if rules else F.lit(None).cast("string")

    groups = connected_components(links, "url", "target").withColumn("own", own("node")[1])
    blocked = (groups.groupBy("component").agg(F.max(F.col("own") == "block").alias("any_block"),
                                               F.max(F.col("own") == "allow").alias("any_allow"))
               .where("any_block and not coalesce(any_allow, false)").select("component"))
    aliases = (groups.where("own is null").join(blocked, "component", "left_semi")
               .select(F.col("node").alias("_alias")).distinct())
    rule, verdict = own(url)
    judged = pages.join(aliases, F.col(url) == F.col("_alias"), "left")
    return judged.select(
        *pages.columns, host_of(F.col(url)).alias("host"), path_of(F.col(url)).alias("path"), rule.alias("rule"),
        F.coalesce(verdict, F.when(F.col("_alias").isNotNull(), "block"), F.lit("allow")).alias("verdict"),
        F.col("_alias").isNotNull().alias("inherited")).toDF(*given.columns, "host", "path", "rule", "verdict", "inherited")


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict on every web page by the standard rules, its redirects and its canonical links."""
    pages = read_table(spark, data_dir, "pages")
    links = address_variants(pages).unionByName(declared_links(pages))
    return judge_urls(pages.select("page_id", "url"), links).drop("url")
