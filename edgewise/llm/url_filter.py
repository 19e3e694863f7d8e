"""Alias-aware URL filtering: blocking a page also blocks its other URLs.

Redirects and canonical links group URLs into connected components. If a rule blocks any URL in a component,
whether crawled or only referenced, its other URLs are blocked too, unless a rule explicitly allows them.
"""

import re
import string
from collections import defaultdict
from collections.abc import Sequence
from contextlib import suppress
from dataclasses import dataclass
from html.parser import HTMLParser
from urllib.parse import urljoin

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    coalesce,
    col,
    concat,
    explode,
    greatest,
    lit,
    make_valid_utf8,
    nullif,
    regexp_extract,
    regexp_extract_all,
    substring_index,
    translate,
    when,
)
from pyspark.sql.pandas.types import from_arrow_type

from edgewise.llm.tasks import apply_arrow_udf
from edgewise.operators.components import label_connected_components
from edgewise.operators.edges import links
from edgewise.plans.scratch import store
from edgewise.plans.skew import skew_lookup_join
from edgewise.plans.strategies import hint_build_side

ALLOW, BLOCK = "allow", "block"
RULE_BYTES = 96
RULE_ENTRY = pa.struct(
    {
        "length": pa.int64(),
        "allows": pa.bool_(),
        "name": pa.string(),
        "path": pa.string(),
    }
)

# Group 2 captures tags that can reference another URL. Comments, scripts and styles are matched only to skip them.
REDIRECT_TAG_PATTERN = r"(?is)<!--.*?(?:-->|\z)|<(script|style)\b.*?(?:</\1|\z)|(<(?:link|meta|base)\s[^<>]*>)"
REFRESH_TARGET_PATTERN = re.compile(
    r"""\s*[\d.]+\s*[;,]\s*(?:url\s*=\s*)?['"]?([^'"]+)""", re.IGNORECASE
)


@dataclass(frozen=True)
class Rule:
    """An allow or block rule matching URLs on ``host`` or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = ""

    def __post_init__(self):
        if (
            self.verdict not in (ALLOW, BLOCK)
            or not self.host
            or self.host != self.host.lower()
        ):
            raise ValueError(
                f"a rule needs the verdict {ALLOW} or {BLOCK} and a host in lower case: {self}"
            )


def url_host(url: Column) -> Column:
    """Extract the host (after the first ``://``, up to ``/``, ``?`` or ``#``) with A-Z lowercased; empty if absent."""
    return translate(
        _extract_url_part(url, "://([^/?#]*)"),
        string.ascii_uppercase,
        string.ascii_lowercase,
    )


def url_path(url: Column) -> Column:
    """Extract the path (after the host, up to ``?`` or ``#``)."""
    return _extract_url_part(url, "://[^/?#]*([^?#]*)")


def classify_urls(
    pages: DataFrame, rules: Sequence[Rule], redirects: DataFrame | None = None
) -> DataFrame:
    """Classify each row of ``pages`` (``page_id``, ``url``, ``html``) as allowed or blocked, ignoring other columns.

    The result has ``page_id``, ``host``, ``path``, the longest matching ``rule`` (allow wins ties), ``verdict``,
    ``url``, ``alias_group`` (the smallest normalized URL in the page's group) and, for an inherited verdict,
    ``blocked_by`` (the alias it came from). Aliases come from canonical links and refresh tags anywhere in
    the ``html``, and from the crawler's ``redirects`` (``url``, ``target``). URLs that differ only in scheme
    or fragment are treated as equal.

    A URL that is null or has no ``://`` has an empty host and path and no aliases, and is allowed. Null ``html``
    contributes no links. Duplicate rows are preserved, and an empty input produces an empty result.
    """
    html = col("html")
    tags = when(
        html.rlike("(?i)canonical|refresh"),
        regexp_extract_all(html, lit(REDIRECT_TAG_PATTERN), 2),
    )
    tags = array_join(tags, "").alias("tags")
    crawled = store(
        pages.select("page_id", "url", _normalize_url("url").alias("address"), tags)
    )
    targets = apply_arrow_udf(
        _targets, "array<string>", make_valid_utf8("url"), make_valid_utf8("tags")
    )
    pages_with_tags = crawled.rows.where("address IS NOT NULL AND tags <> ''")
    edges = pages_with_tags.select("url", explode(targets).alias("target"))
    if redirects is not None:
        edges = edges.union(redirects.select("url", "target"))
    aliases = _build_alias_groups(
        edges.select(
            _normalize_url("url").alias("src"), _normalize_url("target").alias("dst")
        ),
        rules,
    )

    classified_df = _with_matching_rule(
        skew_lookup_join(crawled, aliases, "address", "left"), col("url"), rules
    )
    blocked_by = when(col("ruling").isNull(), col("blocked_by"))
    verdict = coalesce("ruling", when(blocked_by.isNotNull(), BLOCK), lit(ALLOW))
    return classified_df.select(
        "page_id",
        "host",
        "path",
        "rule",
        verdict.alias("verdict"),
        "url",
        "alias_group",
        blocked_by.alias("blocked_by"),
    )


def _extract_url_part(url: Column, pattern: str) -> Column:
    return coalesce(regexp_extract(url, pattern, 1), lit(""))


def _normalize_url(col_name: str) -> Column:
    """Normalize the URL in ``col_name`` to its host, path and query; null if it has no host."""
    url = col(col_name)
    path = coalesce(nullif(url_path(url), lit("")), lit("/"))
    return concat(
        nullif(url_host(url), lit("")), path, _extract_url_part(url, "://[^?#]*([^#]*)")
    )


def _build_alias_groups(edges: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Map each ``address`` that has an alias to its ``alias_group`` and the group's smallest blocked address."""
    components = store(
        label_connected_components(links(edges)).toDF("address", "label")
    )
    classified_df = _with_matching_rule(
        components.rows, concat(lit("://"), "address"), rules
    )
    blocked_url = when(col("ruling") == BLOCK, col("address"))
    groups = classified_df.groupBy("label").agg(
        F.min("address").alias("alias_group"), F.min(blocked_url).alias("blocked_by")
    )
    return skew_lookup_join(components, groups, "label").drop("label")


def _with_matching_rule(df: DataFrame, url: Column, rules: Sequence[Rule]) -> DataFrame:
    """Add ``host``, ``path``, the longest matching ``rule`` and its verdict as ``ruling``.

    Rules are joined on host suffix, once per distinct label count, so more rules do not raise the per-URL cost.
    """
    rules_by_depth: dict[int, dict[str, list[tuple]]] = defaultdict(
        lambda: defaultdict(list)
    )
    for rule in rules:
        name = rule.host + rule.path
        rules_by_depth[rule.host.count(".") + 1][rule.host].append(
            (len(name), rule.verdict == ALLOW, name, rule.path)
        )
    size_bytes = sum(
        2 * len(f"{rule.host}{rule.path}".encode()) + RULE_BYTES for rule in rules
    )
    null_rule = lit(None).cast(from_arrow_type(RULE_ENTRY))
    df = df.withColumns(
        {"host": url_host(url), "path": url_path(url), "best": null_rule}
    )
    for depth, rules_by_host in rules_by_depth.items():
        entries = pa.array(list(rules_by_host.values()), pa.list_(RULE_ENTRY))
        rules_df = df.sparkSession.createDataFrame(
            pa.table({"suffix": list(rules_by_host), "listed": entries})
        )
        df = df.withColumn("suffix", substring_index("host", ".", -depth))
        df = df.join(
            hint_build_side(rules_df, "broadcast", size_bytes), "suffix", "left"
        )
        matching_rules = F.filter(
            "listed", lambda entry: col("path").startswith(entry["path"])
        )
        df = df.withColumn("best", greatest("best", array_max(matching_rules))).drop(
            "suffix", "listed"
        )
    verdict = when(col("best.allows"), ALLOW).when(~col("best.allows"), BLOCK)
    return df.withColumns({"rule": col("best.name"), "ruling": verdict})


def _targets(urls: pa.Array, tags: pa.Array) -> pa.Array:
    targets = [
        _RedirectTagParser(markup).resolved(url)
        for url, markup in zip(urls.to_pylist(), tags.to_pylist())
    ]
    return pa.array(targets, pa.list_(pa.string()))


class _RedirectTagParser(HTMLParser):
    """Extract the first base URL, canonical link and meta refresh target from HTML tags."""

    def __init__(self, markup: str):
        super().__init__()
        self._first: dict[str, str] = {}
        self.feed(markup)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        values = defaultdict(
            str, {name: value.strip() for name, value in reversed(attrs) if value}
        )
        if tag == "base" and values["href"]:
            self._first.setdefault("base", values["href"])
        elif tag == "link" and "canonical" in values["rel"].lower().split():
            self._first.setdefault("canonical", values["href"])
        elif values["http-equiv"].lower() == "refresh" and (
            target := REFRESH_TARGET_PATTERN.match(values["content"])
        ):
            self._first.setdefault("refresh", target[1].strip())

    def resolved(self, url: str) -> list[str]:
        """Resolve the targets to absolute URLs, skipping malformed ones."""
        targets = []
        for kind in ("canonical", "refresh"):
            if self._first.get(kind):
                with suppress(ValueError):
                    targets.append(
                        urljoin(
                            urljoin(url, self._first.get("base", "")), self._first[kind]
                        )
                    )
        return targets
