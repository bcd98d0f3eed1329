"""Allow or block pages by URL, applying a small rule set first and then a blocklist of any size.

A blocked Bloom filter built from the blocklist rules out nearly all pages without a shuffle. Only candidate
matches are joined with the blocklist itself, which removes the false positives.
"""

from collections.abc import Sequence
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    sort_array,
    split,
    struct,
    when,
    xxhash64,
)

from starloft.functions.evaluation import with_columns_once
from starloft.functions.text import ascii_lower
from starloft.llm.bloom import DEFAULT_MAX_BYTES, BloomFilter
from starloft.llm.frames import passthrough_hash, restore_columns, stash_columns
from starloft.operators.skew import fits_broadcast, lookup_join
from starloft.sources.scratch import materialize

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)\??([^#]*)"
# Query parameters that only identify the traffic source.
_TRACKING_PARAM_PATTERN = (
    r"(?i)^(utm_[a-z]+|gclid|fbclid|msclkid|mc_cid|mc_eid|ref)(=|$)"
)


class Rule(NamedTuple):
    """An allow or block rule for a lowercase host and all its subdomains, limited to paths starting with `path`."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"


def classify_urls(
    pages: DataFrame,
    blocklist: DataFrame,
    rules: Sequence[Rule] = (),
    bits_per_url: int = 16,
    max_filter_bytes: int = DEFAULT_MAX_BYTES,
) -> DataFrame:
    """Classify each page's `url` against `rules` and the `url` column of `blocklist`.

    Adds the following columns, replacing existing ones with the same names:

    - `host` is the text between the first `://` and the next `/`, `?` or `#`, with ASCII letters lowercased. `path`
      follows it up to `?` or `#`. Both are empty for a null URL or one without `://`, which is never blocklisted.
    - `rule` is the host and path of the longest matching rule, or null. Ties go to the first rule.
    - `verdict` comes from that rule. If none matches, it is 'block' for blocklisted pages and 'allow' otherwise.
    - `canonical_url` strips the scheme, user info, default port, leading `www.`, repeated and trailing slashes,
      tracking parameters and fragment, and sorts the remaining parameters. `listed` is true if it is in the blocklist.

    Returns one row per input row, including duplicates. Null and duplicate blocklist entries have no effect. The
    Bloom filter size only affects how many pages reach the exact join, never a verdict.
    """
    blocked_urls = (
        _with_url_parts(blocklist.select("url"))
        .where("canonical_url != ''")
        .select("canonical_url")
    )
    blocked_urls = materialize(blocked_urls.distinct()).withColumn("listed", lit(True))
    url_hash = xxhash64("canonical_url")
    bloom = BloomFilter.of(blocked_urls, url_hash, bits_per_url, max_filter_bytes)
    flagged = bloom.mark(
        _with_url_parts(stash_columns(pages, "url")), url_hash, "possible"
    )

    candidates = flagged.where("possible").withColumn(
        "row_hash", passthrough_hash(flagged)
    )
    blocked_urls = (
        blocked_urls
        if fits_broadcast(blocked_urls)
        else blocked_urls.hint("shuffle_hash")
    )
    joined = lookup_join(
        candidates, blocked_urls, ["canonical_url"], ["row_hash"], "left"
    )
    all_pages = joined.unionByName(
        flagged.where("NOT possible"), allowMissingColumns=True
    ).fillna({"listed": False})

    rule = _longest_matching_rule(rules)
    verdict = coalesce(rule["verdict"], when(col("listed"), "block").otherwise("allow"))
    detail_cols = {name: col(name) for name in ("canonical_url", "listed")}
    return restore_columns(
        all_pages, "host", "path", rule=rule["name"], verdict=verdict, **detail_cols
    )


def _longest_matching_rule(rules: Sequence[Rule]) -> Column:
    def match_rule(rule: Rule) -> Column:
        host_matches = (col("host") == rule.host) | col("host").endswith(
            f".{rule.host}"
        )
        rule_struct = struct(
            lit(rule.host + rule.path).alias("name"), lit(rule.verdict).alias("verdict")
        )
        return when(host_matches & col("path").startswith(rule.path), rule_struct)

    longest_first = sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    return coalesce(
        *map(match_rule, longest_first),
        lit(None).cast("struct<name: string, verdict: string>"),
    )


def _with_url_parts(df: DataFrame) -> DataFrame:
    host, path, query = (
        regexp_extract(coalesce("url", lit("")), _URL_PARTS_PATTERN, group)
        for group in (1, 2, 3)
    )
    df = with_columns_once(
        df, {"host": ascii_lower(host), "path": path, "query": query}
    )
    canonical_host = regexp_replace("host", r"^(.*@)?(www\.)?|\.?(:80|:443)?$", "")
    canonical_path = regexp_replace("path", "/(?=/|$)", "")
    params = F.filter(
        split("query", "&"),
        lambda param: (param != "") & ~param.rlike(_TRACKING_PARAM_PATTERN),
    )
    sorted_query = nullif(array_join(sort_array(params), "&"), lit(""))
    return with_columns_once(
        df,
        {
            "canonical_url": concat_ws(
                "?", concat(canonical_host, canonical_path), sorted_query
            )
        },
    )
