"""URL filtering with allowlist and blocklist rules, falling back to association rules mined from labelled URLs.

Pattern growth (the FP-growth recursion, with conditional pattern bases stored as rows) finds token sets that are
frequent in blocked URLs. A set becomes a rule if it meets the support and confidence thresholds and no simpler rule
does. An inverted index keys each rule by its rarest token, so a URL is checked against only a few candidate
rules.
"""

from __future__ import annotations

import math
import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_contains,
    array_distinct,
    array_except,
    array_join,
    arrays_overlap,
    bit_xor,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    explode_outer,
    get,
    lit,
    lower,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

from playtrail.llm.documents import annotate_documents
from playtrail.operators.joins import skew_join
from playtrail.storage.scratch import materialize, materialize_result

ALLOW, BLOCK = "allow", "block"

# Hostname keywords that indicate an advertising, adult, gambling or drug-selling site.
UNWANTED_HOST_WORDS = "ads adult bets betting casino pharmacy pills poker porn slots spam viagra xxx".split()


@dataclass(frozen=True)
class ListedRule:
    """An allow or block rule matching URLs on ``host`` or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(
            self.path
        )


def url_host(url: Column) -> Column:
    """Extract the host, from the first ``://`` up to ``/``, ``?`` or ``#``, with A-Z lowercased; empty if absent."""
    return translate(
        _extract_url_part(url, 1), string.ascii_uppercase, string.ascii_lowercase
    )


def url_path(url: Column) -> Column:
    return _extract_url_part(url, 2)


def url_tokens(url: Column) -> Column:
    """Return a URL's distinct alphabetic tokens, prefixed by component: ``host:``, ``path:`` or ``query:``."""

    def tokenize_part(group_index: int, component: str) -> Column:
        words = regexp_extract_all(
            lower(_extract_url_part(url, group_index)), lit(r"\p{L}+"), 0
        )
        return transform(words, lambda word: concat(lit(f"{component}:"), word))

    return array_distinct(
        concat(
            tokenize_part(1, "host"),
            tokenize_part(2, "path"),
            tokenize_part(3, "query"),
        )
    )


def has_unwanted_host(
    url: Column, words: Sequence[str] = tuple(UNWANTED_HOST_WORDS)
) -> Column:
    """Return whether any host token is in ``words``. Serves as a weak label for unlabelled crawls."""
    return arrays_overlap(url_tokens(url), lit([f"host:{word}" for word in words]))


def mine_rules(
    labelled: DataFrame,
    min_support: float = 0.001,
    min_confidence: float = 0.9,
    min_urls: int = 10,
) -> DataFrame:
    """Mine rules from ``url`` and ``blocked``, returning ``tokens`` (rarest first), ``support`` and ``confidence``.

    URLs are deduplicated and count as blocked if any of their rows is; rows with a null are ignored. A rule's tokens
    must co-occur in blocked URLs numbering at least ``min_urls`` and a ``min_support`` fraction of all URLs. All URL
    tokens are mined, and every minimal rule is returned regardless of length. The search prunes only sets that cannot
    yield a minimal rule, so runtime can still double with each low-confidence token that combines freely with others.
    """

    def compute_rules() -> DataFrame:
        urls = (
            labelled.select("url", "blocked")
            .dropna()
            .groupBy("url")
            .agg(F.max("blocked").alias("blocked"))
        )
        urls = materialize(urls.withColumn("tokens", url_tokens(col("url"))))
        is_frequent = col("support") >= max(
            math.ceil(min_support * urls.count()), min_urls, 1
        )
        is_confident = col("confidence") >= min_confidence

        count_cols = col("blocked").cast("int").alias("support"), lit(1).alias("urls")
        postings = urls.select("url", *count_cols, explode("tokens").alias("token"))
        digest = bit_xor(xxhash64("url")).alias("digest")
        tokens = materialize(
            _aggregate_rule_metrics(postings, ["token"], digest).filter(is_frequent)
        )
        single_token_rules = tokens.filter(is_confident).select(
            array("token").alias("tokens"), "support", "confidence"
        )

        items = materialize(_items(postings, tokens.filter(~is_confident)))
        item_rules = materialize(
            _grow_rules(
                _build_transactions(postings, items), tokens, is_frequent, is_confident
            )
        )
        return single_token_rules.unionByName(
            _expand_rules_to_tokens(
                materialize(_prune_redundant_rules(item_rules)), items
            )
        )

    return materialize_result(labelled.sparkSession, compute_rules)


def classify_urls(
    pages: DataFrame, listed_rules: Sequence[ListedRule], mined_rules: DataFrame
) -> DataFrame:
    """Add the ``host``, ``path`` and ``verdict`` for ``url`` to every row of ``pages``, preserving duplicates.

    ``rule`` is the longest matching listed rule (the first on a tie) and takes precedence. Otherwise a URL is blocked
    if it contains all tokens of a rule from :func:`mine_rules`; ``mined_rule`` and ``confidence`` report the
    highest-confidence match. A URL that is null or lacks ``://`` has an empty host and path, and is allowed.
    """
    host = url_host(col("url"))
    path = url_path(col("url"))
    longest_first = sorted(listed_rules, key=lambda rule: -len(rule.name))

    def get_rule_field(field: str) -> Column:
        values = (
            when(rule.fits(col("host"), col("path")), getattr(rule, field))
            for rule in longest_first
        )
        return coalesce(*values, lit(None).cast("string"))

    # Include the page in the join key so that a URL shared by many pages does not become a hot key.
    join_key = {"page": xxhash64("page_id"), "url": col("url")}
    urls = pages.select(*(value.alias(name) for name, value in join_key.items()))
    matches = _match_rules(urls.withColumn("held", url_tokens(col("url"))), mined_rules)
    best_matches = matches.groupBy(*join_key).agg(
        F.max(struct("confidence", array_join("tokens", " ").alias("rule"))).alias(
            "best"
        )
    )
    annotated = annotate_documents(
        pages,
        best_matches,
        lambda match: {
            "host": host,
            "path": path,
            "mined_rule": match["best"]["rule"],
            "confidence": match["best"]["confidence"],
        },
        join_key,
    )
    mined_verdict = when(col("mined_rule").isNull(), ALLOW).otherwise(BLOCK)
    return annotated.withColumns(
        {
            "rule": get_rule_field("name"),
            "verdict": coalesce(get_rule_field("verdict"), mined_verdict),
        }
    )


def _extract_url_part(url: Column, group_index: int) -> Column:
    return coalesce(
        regexp_extract(url, r"://([^/?#]*)([^?#]*)([^#]*)", group_index), lit("")
    )


def _aggregate_rule_metrics(
    df: DataFrame, keys: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Compute the URL count (``urls``), blocked URL count (``support``) and blocked ratio (``confidence``) per key."""
    counts = df.groupBy(*keys).agg(
        F.sum("support").alias("support"), F.sum("urls").alias("urls"), *extra_aggs
    )
    return counts.withColumn("confidence", col("support") / col("urls"))


def _items(postings: DataFrame, tokens: DataFrame) -> DataFrame:
    """Map each ``token`` to its URL count (``holders``) and a canonical ``item`` for tokens with the same URL set."""
    joined = skew_join(
        postings,
        tokens.select("token", col("urls").alias("holders"), "digest"),
        ["token"],
    )
    joined = joined.withColumn(
        "twin", F.min("token").over(Window.partitionBy("url", "holders", "digest"))
    )
    # Digests can collide. A candidate is equivalent only if it has the same URL count and is in all the token's URLs.
    item = when(F.min("twin") == F.max("twin"), F.min("twin")).otherwise(col("token"))
    return joined.groupBy("token", "holders").agg(item.alias("item"))


def _build_transactions(postings: DataFrame, items: DataFrame) -> DataFrame:
    """Build the conditional base of the empty ``prefix``, where ``rest`` lists each URL's items, rarest first."""
    item_postings = skew_join(
        postings, items.filter(col("token") == col("item")), ["token"]
    )
    rarest_first = sort_array(collect_list(struct("holders", "token")))["token"]
    transactions = item_postings.groupBy("url", "support", "urls").agg(
        rarest_first.alias("rest")
    )
    return transactions.select(
        array().cast("array<string>").alias("prefix"), "rest", "support", "urls"
    )


def _extend_conditional_bases(bases: DataFrame) -> DataFrame:
    """Build the conditional bases of all prefixes extended by one item, merging identical rows as in an FP-tree."""
    exploded = _aggregate_rule_metrics(bases, ["prefix", "rest"]).select(
        "*", posexplode("rest").alias("at", "token")
    )
    extended = exploded.withColumns(
        {
            "prefix": array_append("prefix", col("token")),
            "rest": F.slice("rest", col("at") + 2, size("rest")),
        }
    )
    return _aggregate_rule_metrics(
        extended.filter(size("rest") > 0), ["prefix", "rest"]
    ).drop("confidence")


def _grow_rules(
    bases: DataFrame, tokens: DataFrame, is_frequent: Column, is_confident: Column
) -> DataFrame:
    """Mine rules of two or more items. The result includes all minimal rules and may include redundant ones.

    An item is pruned from a prefix's base if their union is infrequent or already a rule, or if every allowed URL
    with the prefix contains the item: any rule with both is then at least as confident without the item.
    """
    allowed_count = col("urls") - col("support")
    frontier = tokens.filter(~is_confident).withColumn("tokens", array("token"))
    rules = frontier.select("tokens", "support", "confidence").limit(0)
    while not frontier.isEmpty():
        bases = materialize(_extend_conditional_bases(bases))
        itemsets = _aggregate_rule_metrics(
            bases.withColumn("token", explode("rest")), ["prefix", "token"]
        ).filter(is_frequent)
        prefixes = frontier.select(
            col("tokens").alias("prefix"), allowed_count.alias("allowed_before")
        )
        itemsets = itemsets.join(prefixes, "prefix").filter(
            allowed_count < col("allowed_before")
        )
        itemsets = materialize(
            itemsets.withColumn("tokens", array_append("prefix", col("token")))
        )
        rules = rules.unionByName(itemsets.filter(is_confident).select(*rules.columns))

        frontier = itemsets.filter(~is_confident)
        extensions = frontier.groupBy("prefix").agg(
            collect_list("token").alias("onward")
        )
        remaining_items = F.filter(
            "rest", lambda token: array_contains("onward", token)
        )
        bases = skew_join(bases, extensions, ["prefix"]).withColumn(
            "rest", remaining_items
        )
    return rules


def _expand_rules_to_tokens(rules: DataFrame, items: DataFrame) -> DataFrame:
    """Expand each item rule into every combination of one token per item, with ``tokens`` sorted rarest first."""
    members = items.groupBy("item").agg(
        collect_list(struct("holders", "token")).alias("members")
    )
    expanded = rules.withColumn("item", explode("tokens"))
    expanded = (
        skew_join(expanded, members, ["item"])
        .groupBy(*rules.columns)
        .agg(collect_list("members").alias("of"))
    )
    token_cols = [
        f"token_{i}" for i in range(rules.agg(F.max(size("tokens"))).first()[0] or 1)
    ]
    for i, token_col in enumerate(token_cols):
        expanded = expanded.withColumn(token_col, explode_outer(get("of", i)))
    tokens = sort_array(array_compact(array(*token_cols)))["token"]
    return expanded.select(tokens.alias("tokens"), "support", "confidence")


def _match_rules(df: DataFrame, rules: DataFrame) -> DataFrame:
    """Join each row to every rule whose tokens are all in ``held``, using the rule's rarest token as the join key."""
    postings = df.withColumn("token", explode("held"))
    index = rules.withColumn("token", col("tokens")[0])
    return skew_join(postings, index, ["token"]).filter(
        size(array_except("tokens", "held")) == 0
    )


def _prune_redundant_rules(rules: DataFrame) -> DataFrame:
    """Drop rules that are strict supersets of another rule, since they block no additional URLs."""
    redundant = _match_rules(rules.select(col("tokens").alias("held")), rules).filter(
        size("tokens") < size("held")
    )
    return rules.join(
        redundant.select(col("held").alias("tokens")), "tokens", "left_anti"
    )
