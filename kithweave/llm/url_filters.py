"""Allow and block rules for web pages that also hold for a page's other addresses.

Redirects and canonical links tie addresses together; connected components over those
links carry a rule's decision to every alias that no rule names. A rule on the address
itself always wins, and among aliases an allow wins over a block.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kithweave.operators.components import component_labels
from kithweave.session import StateTables

_REST = "IF(instr({0}, '://') > 0, substring({0}, instr({0}, '://') + 3), '')"
_CANONICAL = r"""(?i)<link\b[^>]*\brel\s*=\s*["']?canonical\b[^>]*>"""
_REFRESH = r"""(?i)<meta\b[^>]*\bhttp-equiv\s*=\s*["']?refresh\b[^>]*>"""


def host_and_path(url: str) -> tuple[Column, Column]:
    """Host (A-Z as a-z) and path of the URL column; both empty without ``://``."""
    rest = F.coalesce(F.expr(_REST.format(url)), F.lit(""))
    host = F.translate(F.regexp_extract(rest, r"^([^/?#]*)", 1), string.ascii_uppercase, string.ascii_lowercase)
    return host, F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def address(url: str) -> Column:
    """One spelling for addresses that lead to the same page.

    Drops the scheme, a leading ``www.`` or ``m.``, the fragment, tracking parameters and a
    trailing slash. Null without ``://``.
    """
    host, path = host_and_path(url)
    query = F.regexp_extract(F.col(url), r"^[^?#]*\?([^#]*)", 1)
    kept = F.array_join(F.filter(F.split(query, "&"), lambda p: (p != "") & ~p.rlike("^(utm_[a-z]+|ref)=")), "&")
    return F.when(F.col(url).contains("://"), F.concat(
        F.regexp_replace(host, r"^(www|m)\.", ""), F.regexp_replace(path, "/$", ""), F.lit("?"), kept))


def _unescaped(text: Column) -> Column:
    """The characters that HTML writes as references in addresses; ``&`` last."""
    for reference, char in (("lt|#60|#x3c", "<"), ("gt|#62|#x3e", ">"), ("quot|#34|#x22", '"'), ("apos|#39|#x27", "'"), ("amp|#38|#x26", "&")):
        text = F.regexp_replace(text, f"(?i)&({reference});", char)
    return text


def _without_dots(url: Column) -> Column:
    """``url`` with the steps ``.`` and ``..`` of its path taken."""
    path = F.regexp_extract(url, r"^[^:/?#]+://[^/?#]*/([^?#]*)", 1)
    steps = F.split(F.regexp_replace(path, r"(^|/)(\.\.?)$", "$1$2/"), "/")
    taken = F.aggregate(steps, F.array().cast("array<string>"), lambda done, step: F.when(
        step == "..", F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(0)))).when(step == ".", done).otherwise(F.array_append(done, step)))
    whole = F.concat(F.regexp_extract(url, r"^([^:/?#]+://[^/?#]*/)", 1), F.array_join(taken, "/"),
                     F.regexp_extract(url, r"^[^?#]*(.*)$", 1))
    return F.when(path.rlike(r"(^|/)\.\.?(/|$)"), whole).otherwise(url)


def page_links(pages: DataFrame) -> DataFrame:
    """Redirect and canonical links between addresses, as the pages' HTML states them.

    Returns the addresses ``a`` and ``b`` of the page and of its target, and ``target``, the
    target's whole URL. Relative targets start from the page's URL.
    """
    def target(tag: str, value: str) -> Column:
        return F.regexp_extract(F.regexp_extract("html", tag, 0), value, 1)

    found = F.array(target(_CANONICAL, r"""(?i)\bhref\s*=\s*["']?([^"'\s>]+)"""),
                    target(_REFRESH, r"""(?i)\burl\s*=\s*["']?([^"'\s>]+)"""))
    host, path = host_and_path("url")
    to = (pages.select("url", F.concat(F.lit("http://"), host).alias("site"), path.alias("path"), F.explode(found).alias("to"))
          .where("to <> ''").withColumn("to", _unescaped(F.col("to"))))
    folder = F.concat(F.lit("/"), F.regexp_extract("path", "^/(.*/)?", 1))
    whole = (F.when(F.col("to").rlike("^[A-Za-z][A-Za-z0-9+.-]*:"), F.col("to"))
             .when(F.col("to").startswith("//"), F.concat(F.lit("http:"), "to"))
             .when(F.col("to").startswith("/"), F.concat("site", "to"))
             .when(F.col("to").startswith("?"), F.concat("site", "path", "to"))
             .when(F.col("to").startswith("#"), F.col("url"))
             .otherwise(F.concat("site", folder, "to")))
    return (to.select("url", whole.alias("target")).withColumn("target", _without_dots(F.col("target")))
            .select(address("url").alias("a"), address("target").alias("b"), "target"))


def filter_urls(pages: DataFrame, rules: DataFrame, links: DataFrame | None = None) -> DataFrame:
    """Judge the ``url`` of every page by ``rules(verdict, host, path)``.

    A rule fits its host and all its subdomains where the URL's path starts with the
    rule's; the longest rule wins. ``links(a, b)`` ties addresses together and defaults to
    :func:`page_links`, which needs the column ``html``. If links have a column ``target``,
    rules also judge those URLs, so a page follows a target that is no page itself. Returns ``page_id``, ``host``,
    ``path``, ``rule`` (host and path of the rule, else null) and ``verdict``: the rule's; else
    ``allow`` or ``block`` as rules say of its aliases, an allow first; else ``allow``.

    A URL that is null or has no ``://`` has an empty host and path, fits no rule and is
    allowed. Every row gets its verdict, also repeated ones and those without page_id.
    """
    if links is None:
        links = StateTables(pages.sparkSession, "url-links").put(page_links(pages))
    host, path = host_and_path("url")
    known = pages.select("url")
    if "target" in links.columns:
        known = known.union(links.select("target"))
    urls = known.where("url is not null").distinct().select(
        "url", host.alias("host"), path.alias("path"), address("url").alias("node"))
    labels = F.split("host", r"\.")
    suffixes = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    named = rules.select(F.col("host").alias("suffix"), F.col("path").alias("prefix"), F.col("verdict").alias("ruled"))
    fits = (urls.where("host <> ''").select("url", "path", F.explode(suffixes).alias("suffix")).join(named, "suffix")
            .where(F.col("path").startswith(F.col("prefix")))
            .select("url", F.concat("suffix", "prefix").alias("rule"), "ruled")
            .groupBy("url").agg(F.max(F.struct(F.length("rule"), F.col("ruled") == "allow", "rule", "ruled")).alias("best"))
            .select("url", "best.rule", "best.ruled"))
    judged = urls.join(fits, "url", "left").join(
        component_labels(links, "url-aliases").withColumnRenamed("id", "node"), "node", "left").withColumn(
        "aliases", F.coalesce("label", "node"))
    shared = judged.where("ruled is not null").groupBy("aliases").agg(F.min("ruled").alias("carried"))
    verdicts = judged.join(shared, "aliases", "left").select(
        "url", "host", "path", "rule", F.coalesce("ruled", "carried", F.lit("allow")).alias("verdict"))
    return pages.select("page_id", "url").join(verdicts, "url", "left").select(
        "page_id", F.coalesce("host", F.lit("")).alias("host"), F.coalesce("path", F.lit("")).alias("path"), "rule",
        F.coalesce("verdict", F.lit("allow")).alias("verdict"))
