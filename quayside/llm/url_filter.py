"""Judge URLs by allow and block rules, and carry blocks over to the URLs' aliases."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.llm.components import connected_components
from quayside.llm.tables import keep
from quayside.sources.tables import read_table

#: The rules of the production filter: verdict and host/path.
RULES = (
    ("allow", "org/"),
    ("block", "example.org/es/"),
    ("block", "example.org/en/1"),
    ("allow", "com/fr/"),
    ("block", "com/de/"),
)

_CAPITALS, _SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_URL = r"(?s)^.*?://([^/?#]*)([^?#]*)"
_CANONICAL = r"""(?is)<link\b(?=[^>]*\brel\s*=\s*["']?canonical\b)[^>]*\bhref\s*=\s*["']?([^"'\s>]+)"""
_REFRESH = r"""(?is)<meta\b(?=[^>]*\bhttp-equiv\s*=\s*["']?refresh\b)[^>]*\burl\s*=\s*["']?([^"'\s>]+)"""


def host_of(url: Column) -> Column:
    """What follows the first ``://``, up to a slash, question mark or hash, in lower case; else empty."""
    return F.coalesce(F.translate(F.regexp_extract(url, _URL, 1), _CAPITALS, _SMALL), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host, up to a question mark or hash; else empty."""
    return F.coalesce(F.regexp_extract(url, _URL, 2), F.lit(""))


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """The longest rule that fits, as a struct of verdict and rule; null where none does.

    A rule ``host/path`` fits the host and all its subdomains if the URL's path
    starts with the rule's. Of equally long rules the one with the longer host wins.
    """
    found = F.lit(None).cast("struct<verdict:string,rule:string>")
    for verdict, rule in sorted(rules, key=lambda r: (len(r[1]), r[1].find("/"))):
        name, _, rest = rule.partition("/")
        fits = ((host == name) | host.endswith(f".{name}")) & path.startswith(f"/{rest}")
        found = F.when(fits, F.struct(F.lit(verdict).alias("verdict"), F.lit(rule).alias("rule"))).otherwise(found)
    return found


def usual_alias(host: Column, path: Column) -> Column:
    """The address that sites redirect their variants to: no ``www.`` or ``m.``, no file ending, no last slash."""
    return F.concat(
        F.regexp_replace(host, r"^(www|m)\.(?=.*\.)", ""), F.regexp_replace(path, r"(/index)?(\.html?)?/*$", "")
    )


def _without_dots(path: Column) -> Column:
    """The path with its ``.`` and ``..`` segments resolved."""
    segments = F.split(F.regexp_replace(path, r"/(\.\.?)$", "/$1/"), "/")
    # The first segment is the empty one before the first slash, which stays.
    step = lambda done, x: (
        F.when(x == ".", done).when(x == "..", F.slice(done, F.lit(1), F.greatest(F.size(done) - 1, F.lit(1)))).otherwise(F.concat(done, F.array(x)))
    )
    return F.array_join(F.aggregate(segments, F.array().cast("array<string>"), step), "/")


def page_links(pages: DataFrame) -> DataFrame:
    """Edges (a, b) between the addresses of pages and those they redirect to or call canonical.

    An address is the lower-cased host and the path. Links come from each
    page's canonical link and refresh element, resolved against its host and
    folder, and from the usual redirects between variants of one address.
    """
    host, path = host_of(F.col("url")), path_of(F.col("url"))
    own = pages.select(host.alias("host"), path.alias("path"), "html").where("host <> ''")

    def declared(pattern: str) -> Column:
        to = F.regexp_extract("html", pattern, 1)
        full = F.when(to.startswith("//"), F.concat(F.lit("http:"), to)).otherwise(to)
        inner = F.regexp_extract(to, r"^[^?#]*", 0)
        folder = F.concat(F.lit("/"), F.regexp_extract("path", r"(?s)^/(.*/)?", 1))
        return (
            F.when(full.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*://"), F.concat(host_of(full), path_of(full)))
            .when(to.startswith("/"), F.concat("host", _without_dots(inner)))
            # Other schemes, such as mailto:, name no page.
            .when((inner != "") & ~to.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*:"), F.concat("host", _without_dots(F.concat(folder, inner))))
        )

    to = F.array(usual_alias(F.col("host"), F.col("path")), declared(_CANONICAL), declared(_REFRESH))
    return own.select(F.concat("host", "path").alias("a"), F.explode(to).alias("b")).where("b <> '' AND a <> b")


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str]] = RULES, redirects: DataFrame | None = None) -> DataFrame:
    """Give every page the verdict ``allow`` or ``block``.

    ``pages`` has page_id, url and html; ``redirects``, if given, more pairs of
    URLs (from_url, to_url). A page that a rule fits gets the verdict of the
    longest one. Any other page takes part in its redirect equivalence, the
    connected component of its address: it is blocked if a rule blocks any
    address there, unless a rule allows one, since an explicit allow goes
    before a block that is only inherited. Without either it is allowed.

    Returns page_id, host, path, rule (null where none fits), verdict and
    aliased (whether the verdict comes from the component), one row for each
    row of ``pages``. A null url or one without ``://`` has an empty host and
    path, fits no rule and has no aliases. Other columns are ignored.
    """
    links = page_links(pages)
    if redirects is not None:
        ends = [F.concat(host_of(F.col(c)), path_of(F.col(c))).alias(n) for c, n in (("from_url", "a"), ("to_url", "b"))]
        links = links.union(redirects.select(*ends).where("a <> '' AND b <> '' AND a <> b"))
    # A block can only come from an address that a rule fits, so the components are made once and kept.
    groups = keep(connected_components(links), "url-aliases")
    cut = F.when(F.instr("node", "/") > 0, F.instr("node", "/") - 1).otherwise(F.length("node"))
    judged = groups.withColumn("r", matching_rule(F.substring("node", F.lit(1), cut), F.substring("node", cut + 1, F.length("node")), rules))
    decided = (
        judged.where("r IS NOT NULL")
        .groupBy("component")
        .agg(F.max(F.when(F.col("r.verdict") == "allow", 1).otherwise(0)).alias("allowed"))
        .select("component", F.when(F.col("allowed") == 1, "allow").otherwise("block").alias("inherited"))
    )
    aliases = groups.join(decided, "component").select(F.col("node").alias("address"), "inherited")
    host, path = host_of(F.col("url")), path_of(F.col("url"))
    own = pages.select("page_id", host.alias("host"), path.alias("path")).withColumn("r", matching_rule(F.col("host"), F.col("path"), rules))
    return (
        own.withColumn("address", F.concat("host", "path"))
        .join(aliases, "address", "left")
        .select(
            "page_id",
            "host",
            "path",
            F.col("r.rule").alias("rule"),
            F.coalesce("r.verdict", "inherited", F.lit("allow")).alias("verdict"),
            (F.col("r").isNull() & F.col("inherited").isNotNull()).alias("aliased"),
        )
    )


def judged_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge every URL of the pages table by the production rules."""
    return judge_urls(read_table(spark, data_dir, "pages"))
