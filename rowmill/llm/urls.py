"""URL filtering: rules on hosts and paths, carried over to the other addresses of a page.

Rules judge the addresses they fit, the longest one winning. Pages often answer at further
addresses, known from redirects and canonical links. These links join addresses into groups
(connected components), and an address without a rule of its own takes its group's verdict:
``allow`` if a rule allows any member, else ``block`` if one blocks any, else the default.

Defined results: a null address, or one without ``://``, has an empty host and path, fits no
rule and has no group; repeated rows are judged each; other columns are ignored; an empty
table gives an empty result. The rules of one host are kept in one row.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowmill.llm.components import connected_components
from rowmill.operators.joins import join_lookup
from rowmill.session import work_root

_PARTS = r"(?s)\A.*?://([^/?#]*)([^?#]*)(\??[^#]*)"
_CANONICAL = r"""(?is)<link\b(?=[^>]*\brel\s*=\s*["']?canonical\b)[^>]*?\bhref\s*=\s*["']?([^"'\s>]+)"""
_REFRESH = r"""(?is)<meta\b(?=[^>]*\bhttp-equiv\s*=\s*["']?refresh\b)[^>]*?\burl\s*=\s*["']?([^"'\s>]+)"""


def _part(url: Column, number: int) -> Column:
    return F.coalesce(F.regexp_extract(url, _PARTS, number), F.lit(""))


def host_of(url: Column) -> Column:
    """What stands between ``://`` and the path, with A-Z in lower case."""
    return F.translate(_part(url, 1), string.ascii_uppercase, string.ascii_lowercase)


def path_of(url: Column) -> Column:
    """The path, without query and fragment."""
    return _part(url, 2)


def address_of(url: Column) -> Column:
    """``url`` without scheme and fragment, which do not change the page; null if it has no host."""
    host = host_of(url)
    return F.when(host != "", F.concat(host, path_of(url), _part(url, 3)))


def _absolute(link: Column, url: Column) -> Column:
    """``link`` as found on the page at ``url``, with scheme and host."""
    site = F.regexp_extract(url, r"\A.*?://[^/?#]*", 0)
    folder = F.regexp_extract(url, r"\A.*?://[^/?#]*(?:[^?#]*/)?", 0)
    return (
        F.when(link.contains("://"), link)
        .when(link.startswith("//"), F.concat(F.lit("http:"), link))
        .when(link.startswith("/"), F.concat(site, link))
        .otherwise(F.concat(F.regexp_replace(folder, r"(://[^/]*)\z", "$1/"), link))
    )


def declared_links(pages: DataFrame) -> DataFrame:
    """``from_url, to_url`` of canonical links and refresh redirects in ``pages`` (``url, html``)."""
    found = F.array(*[F.regexp_extract("html", p, 1) for p in (_CANONICAL, _REFRESH)])
    links = pages.where("url is not null and html is not null").select("url", F.explode(found).alias("link")).where("link != ''")
    return links.select(F.col("url").alias("from_url"), _absolute(F.col("link"), F.col("url")).alias("to_url"))


def _rules_by_host(hosts: DataFrame, rules: DataFrame) -> DataFrame:
    """``host, rules``: for each of ``hosts`` the rules on it and on its parent domains, longest first."""
    path_length = F.char_length("path")
    longest = F.struct(
        (-F.char_length("host") - path_length).alias("a"), path_length.alias("b"),
        "verdict", "path", F.concat("host", "path").alias("rule"),
    )
    by_host = rules.groupBy(F.col("host").alias("domain")).agg(F.collect_list(longest).alias("found"))
    labels = F.split("host", r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    found = join_lookup(hosts.select("host", F.explode(domains).alias("domain")), by_host, "domain")
    # One host has as many rows here as it has labels.
    return found.groupBy("host").agg(F.array_sort(F.flatten(F.collect_list("found"))).alias("rules"))


def fitting_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Add ``rule`` and ``verdict``, null if none fits, to rows with ``host`` and ``path``.

    ``rules`` has ``verdict`` (allow or block), ``host`` and ``path``. A rule fits its host and
    all subdomains where the path starts with its own. Of equally long rules that on the longer
    host wins, then the one that allows.
    """
    by_host = _rules_by_host(urls.select("host").distinct(), rules)
    joined = join_lookup(urls, by_host, "host", "left")
    first = F.get(F.filter("rules", lambda r: F.startswith(F.col("path"), r["path"])), F.lit(0))
    return joined.select(*urls.columns, first["rule"].alias("rule"), first["verdict"].alias("verdict"))


def group_verdicts(links: DataFrame, rules: DataFrame) -> DataFrame:
    """``address, verdict`` of all linked addresses whose group has a rule; ``links`` has ``from_url, to_url``."""
    ends = links.select(address_of(F.col("from_url")).alias("a"), address_of(F.col("to_url")).alias("b"))
    groups = connected_components(ends.where("a is not null and b is not null"))
    url = F.concat(F.lit("//://"), F.col("node"))
    members = groups.select("node", "root", host_of(url).alias("host"), path_of(url).alias("path"))
    judged = fitting_rules(members, rules).checkpoint()
    # ``allow`` sorts before ``block``: one allowing rule decides for the group.
    verdicts = judged.groupBy("root").agg(F.min("verdict").alias("verdict")).where("verdict is not null")
    return join_lookup(judged.select(F.col("node").alias("address"), "root"), verdicts, "root").select("address", "verdict")


def judge_urls(pages: DataFrame, rules: DataFrame, links: DataFrame, *, default: str = "allow") -> DataFrame:
    """``page_id, url, host, path, rule, verdict`` for every row of ``pages`` (``page_id, url``).

    ``links`` are redirects and canonical links, as ``from_url, to_url``.
    """
    work_root(pages.sparkSession)
    url = F.col("url")
    rows = pages.select("page_id", "url", host_of(url).alias("host"), path_of(url).alias("path"), address_of(url).alias("address"))
    rows = fitting_rules(rows, rules)
    inherited = group_verdicts(links, rules).withColumnRenamed("verdict", "_rm_inherited")
    rows = join_lookup(rows, inherited, "address", "left")
    verdict = F.coalesce("verdict", "_rm_inherited", F.lit(default)).alias("verdict")
    return rows.select("page_id", "url", "host", "path", "rule", verdict)
