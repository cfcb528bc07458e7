"""URL filtering with allow and block rules that propagate to every alias of a page.

Redirects and canonical links identify two URLs as the same page. Alias groups are the connected components of that
link graph, so a page cannot bypass a block through a redirect chain of any length.
"""

import re
from collections.abc import Iterable
from string import ascii_lowercase, ascii_uppercase
from urllib.parse import urljoin

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    explode_outer,
    lit,
    make_valid_utf8,
    regexp_extract_all,
)

from smogline.algorithms.components import connected_components
from smogline.algorithms.skew import allow_skew_join
from smogline.functions.expressions import aliased_columns
from smogline.llm.html_blocks import parse_attributes, unescape
from smogline.storage import materialize

ALLOW, BLOCK = "allow", "block"

# Match comments and scripts without capturing them, so that tags inside them are skipped.
_LINK_TAG_PATTERN = (
    r"(?is)<(?:!--.*?(?:-->|\z)|script\b.*?(?:</script|\z)|(?:link|meta)\s([^>]*+))"
)
_REFRESH_TARGET_PATTERN = re.compile(
    r"""[\d.\s]*[;,]\s*(?:url\s*=\s*)?['"]?([^'"]+)""", re.IGNORECASE
)


def _part(url: str, group: int) -> str:
    return (
        f"regexp_extract(coalesce({url}, ''), '://([^/?#]*)([^?#]*)([^#]*)', {group})"
    )


def url_host(url: str) -> str:
    """Return SQL for the ASCII-lower-cased host, between the first `://` and `/`, `?` or `#`. Empty if absent."""
    return f"translate({_part(url, 1)}, '{ascii_uppercase}', '{ascii_lowercase}')"


def url_path(url: str) -> str:
    """Return SQL for the path, between the host and `?` or `#`."""
    return _part(url, 2)


def normalise_url(url: str) -> str:
    """Return SQL that normalises a URL to its host, path and query. Null if there is no host."""
    return f"concat(nullif({url_host(url)}, ''), {url_path(url)}, {_part(url, 3)})"


def build_rule_table(
    spark: SparkSession, rules: Iterable[tuple[str, str]]
) -> DataFrame:
    """Build a DataFrame of `verdict`, `host` and `path` from rules such as `("block", "example.org/private/")`."""
    rows = [
        (verdict, host, slash + path)
        for verdict, rule in rules
        for host, slash, path in [rule.partition("/")]
    ]
    if any(verdict not in (ALLOW, BLOCK) for verdict, _, _ in rows):
        raise ValueError(f"a rule's verdict is {ALLOW!r} or {BLOCK!r}")
    schema = pa.schema(dict.fromkeys(("verdict", "host", "path"), pa.string()))
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    )


def _parse_link_target(url: str, tag: str) -> str | None:
    attributes, target = parse_attributes(tag), None
    if "canonical" in attributes.get("rel", "").lower().split():
        target = attributes.get("href")
    elif attributes.get("http-equiv", "").lower() == "refresh":
        target = (
            match := _REFRESH_TARGET_PATTERN.match(attributes.get("content", ""))
        ) and match[1]
    try:
        return urljoin(url, unescape(target).strip()) if target else None
    except ValueError:
        return None


def extract_declared_links(pages: DataFrame) -> DataFrame:
    """Extract canonical links and meta refresh redirects from `html` as `source` (the page's `url`) and `target`."""

    @arrow_udf("STRING")
    def parse_targets(urls: pa.Array, tags: pa.Array) -> pa.Array:
        return pa.array(
            map(_parse_link_target, urls.to_pylist(), tags.to_pylist()), pa.string()
        )

    tags = regexp_extract_all(pages["html"].cast("string"), lit(_LINK_TAG_PATTERN))
    page_tags = pages.select(
        make_valid_utf8("url").alias("source"), explode_outer(tags).alias("tag")
    )
    candidates = page_tags.where(
        "source IS NOT NULL AND tag RLIKE '(?i)canonical|refresh'"
    )
    return candidates.select("source", parse_targets("source", "tag").alias("target"))


def _match_longest_rules(addresses: DataFrame, rules: DataFrame) -> DataFrame:
    """Return each address's longest matching `rule` and its `allows` flag, joining on host suffixes."""
    rules = rules.where(f"verdict IN ('{ALLOW}', '{BLOCK}') AND host != ''").select(
        *aliased_columns(
            suffix=f"translate(host, '{ascii_uppercase}', '{ascii_lowercase}')",
            prefix="coalesce(path, '')",
            allows=f"verdict = '{ALLOW}'",
        )
    )
    max_labels = (
        rules.selectExpr(r"max(regexp_count(suffix, r'\.') + 1)").first()[0] or 1
    )
    url = "concat('://', address)"
    url_parts = addresses.select(
        "address", *aliased_columns(host=url_host(url), path=url_path(url))
    )
    suffixes = f"array_distinct(transform(sequence(1, {max_labels}), labels -> substring_index(host, '.', -labels)))"
    host_matches = url_parts.select(
        "*", *aliased_columns(suffix=f"explode({suffixes})")
    ).join(rules, "suffix")
    matches = host_matches.where("startswith(path, prefix)")
    longest = "max(struct(length(concat(suffix, prefix)) AS size, allows, concat(suffix, prefix) AS rule))"
    return (
        matches.groupBy("address")
        .agg(*aliased_columns(best=longest))
        .select("address", "best.rule", "best.allows")
    )


def apply_url_rules(pages: DataFrame, rules: DataFrame, links: DataFrame) -> DataFrame:
    """Return each row's `page_id`, URL `host` and `path`, `rule`, `verdict`, `alias_group` and `blocked_by`.

    A rule matches URLs on its `host` or any subdomain whose path starts with its `path`. The longest match takes
    precedence, and allow rules win ties. `links` holds edges from a `source` URL to a `target`, neither of which has
    to appear in `pages`. A URL with no matching rule is blocked if a rule blocks one of its aliases and no rule
    allows any; `blocked_by` then holds that rule. `alias_group` is the minimum normalised URL in the group.

    A URL that is null or lacks `://` has an empty host and path and no aliases, and is allowed. Links with such an
    endpoint are ignored, as are rules without a host or a known verdict. Null ids and duplicate rows are preserved,
    other columns are ignored, and any of the three inputs may be empty.
    """
    url_cols = aliased_columns(
        host=url_host("url"), path=url_path("url"), address=normalise_url("url")
    )
    urls = materialize(pages.select("page_id", *url_cols))
    edges = (
        links.select(
            *aliased_columns(a=normalise_url("source"), b=normalise_url("target"))
        )
        .where("a != b")
        .distinct()
    )
    aliases = materialize(connected_components(edges).toDF("address", "alias_group"))
    valid_urls = urls.where("address IS NOT NULL")
    matches = materialize(
        _match_longest_rules(
            valid_urls.select("address").union(aliases.select("address")), rules
        )
    )

    group_aggs = aliased_columns(group_block="if(bool_or(allows), NULL, min(rule))")
    groups = allow_skew_join(
        aliases.join(matches, "address").groupBy("alias_group").agg(*group_aggs)
    )
    joined = valid_urls.join(
        matches.join(aliases.join(groups, "alias_group", "left"), "address", "full"),
        "address",
        "left",
    )
    verdict_cols = aliased_columns(
        verdict=f"if(coalesce(allows, group_block IS NULL), '{ALLOW}', '{BLOCK}')",
        alias_group="coalesce(alias_group, address)",
        blocked_by="if(rule IS NULL, group_block, NULL)",
    )
    all_urls = joined.unionByName(
        urls.where("address IS NULL"), allowMissingColumns=True
    )
    return all_urls.select("page_id", "host", "path", "rule", *verdict_cols)
