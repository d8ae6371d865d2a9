"""URL filtering with explicit rules and empirical Bayes host reputation, using only DataFrame functions.

A host's share of bad pages has a beta prior centered on the rest of its registered domain, the
domain's on the rest of its suffix, and the suffix's on the rest of the corpus. The prior strength at
each level is estimated from the data by the method of moments. A host is blocked if the lower bound
of its posterior exceeds the threshold, so one bad page cannot block a host, while a new subdomain of
a bad domain is blocked without labels of its own. Pages are aggregated per host before any shuffle.

Rules are matched by equi-joins on parent domain and path prefix, so a host can have any number of rules.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from statistics import NormalDist

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyard.llm.columns import ascii_lower, join_doc_results
from tallyard.operators.joins import lookup_join
from tallyard.sources.scratch import materialize

HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
NUMERIC_HOST_PATTERN = r"^(?:[0-9.]+|\[.*\])$"
# Country-code second-level domains, such as co.uk.
COUNTRY_SUFFIX_PATTERN = r"^(?:ac|co|com|edu|go|gov|ne|net|or|org)\.[a-z]{2}$"

# Prior strength bounds, in page pseudo-counts. The default applies if no group at a level has two labelled pages.
WEAKEST_PRIOR = 2.0
DEFAULT_PRIOR = 10.0
STRONGEST_PRIOR = 200.0
# Cap on a group's page-count weight when estimating prior strength, so that one large host cannot dominate.
FULL_WEIGHT_PAGES = 50


@dataclass(frozen=True)
class ReputationConfig:
    """Settings for blocking hosts whose share of bad pages exceeds `max_bad_share` at the given `confidence`.

    `shared_suffixes` are two-label domains whose subdomains belong to unrelated owners.
    """

    max_bad_share: float = 0.5
    confidence: float = 0.95
    shared_suffixes: Sequence[str] = ()


def filter_urls(
    pages: DataFrame, rules: DataFrame, config: ReputationConfig = ReputationConfig()
) -> DataFrame:
    """Return each row's `page_id`, `host`, `path`, matching `rule`, `verdict` and host reputation.

    `pages` has `page_id`, `url` and the boolean label `bad`, which is null for unlabelled pages.
    `rules` has `verdict` (allow or block), `host` and `path`. A rule matches its host and all
    subdomains by path prefix. The longest rule takes precedence; ties go to the longer host,
    then to the block rule. If no rule matches, host reputation determines the verdict.

    A null URL, or one without `://`, gets an empty host and path and the corpus-level reputation.
    Duplicate rows are counted and evaluated individually, and other columns are ignored.
    URLs are never truncated, and empty input produces an empty result.
    """
    parsed_pages = materialize(pages.select("page_id", *_parse_host_and_path(), "bad"))
    hosts = materialize(compute_host_reputation(parsed_pages, config))
    enriched_pages = _with_best_rule(
        parsed_pages, hosts.select("host", "bad_share", "bad_share_low"), rules
    )
    reputation_verdict = F.when(
        F.col("bad_share_low") > config.max_bad_share, "block"
    ).otherwise("allow")
    return enriched_pages.select(
        "page_id",
        "host",
        "path",
        "best.rule",
        F.coalesce("best.verdict", reputation_verdict).alias("verdict"),
        "bad_share",
        "bad_share_low",
    )


def drop_blocked(
    pages: DataFrame, rules: DataFrame, config: ReputationConfig = ReputationConfig()
) -> DataFrame:
    """Return the rows that `filter_urls` allows, with all columns. Rows join on URL, so ids may be null or duplicated."""
    blocked_pages = filter_urls(pages, rules, config).where(F.col("verdict") == "block")
    blocked_urls = blocked_pages.select(
        F.concat("host", "path").alias("address")
    ).distinct()
    return join_doc_results(
        pages, F.concat(*_parse_host_and_path()), blocked_urls, "anti"
    )


def compute_host_reputation(
    pages: DataFrame, config: ReputationConfig = ReputationConfig()
) -> DataFrame:
    """Compute the posterior mean `bad_share` and its lower bound `bad_share_low` for each `host`.

    Hosts that differ only in user info, port or a trailing dot normalize to one site and share a reputation.
    """
    label = F.when(F.col("host") != "", F.col("bad"))
    hosts = pages.groupBy("host").agg(
        F.count(label).alias("n"), F.count_if(label).alias("n_bad")
    )
    hosts = materialize(
        _with_domain_hierarchy(hosts, config.shared_suffixes).withColumn(
            "corpus", F.lit("all")
        )
    )
    totals = [F.sum(name).alias(name) for name in ("n", "n_bad")]
    n_bad = F.col("n_bad")
    n_good = F.col("n") - F.col("n_bad")

    key_cols = ["corpus"]
    posteriors = (
        hosts.groupBy(*key_cols)
        .agg(*totals)
        .select(*key_cols, (n_bad + 1.0).alias("alpha"), (n_good + 1.0).alias("beta"))
    )
    for level in ("suffix", "domain", "site"):
        groups = materialize(
            lookup_join(
                hosts.groupBy(*key_cols, level).agg(*totals), posteriors, key_cols
            )
        )
        key_cols = [*key_cols, level]
        posteriors = groups.select(*key_cols, *_compute_posterior(groups))

    # Spark SQL has no beta quantile function, so approximate it with the Wilson bound on the posterior counts.
    alpha = F.col("alpha")
    beta = F.col("beta")
    z = NormalDist().inv_cdf(config.confidence)
    mean = alpha / (alpha + beta)
    lower_bound = (alpha + z * z / 2 - z * F.sqrt(mean * beta + z * z / 4)) / (
        alpha + beta + z * z
    )
    return lookup_join(hosts, posteriors, key_cols).select(
        "host",
        "domain",
        "suffix",
        "n",
        "n_bad",
        mean.alias("bad_share"),
        lower_bound.alias("bad_share_low"),
    )


def _compute_posterior(groups: DataFrame) -> tuple[Column, Column]:
    """Compute each group's posterior `alpha` and `beta` from its own counts and its parent's `alpha` and `beta`."""
    n = F.col("n").cast("double")
    n_bad = F.col("n_bad").cast("double")
    # Subtract the group's own pages from the parent to avoid double counting.
    n_other = F.col("alpha") + F.col("beta") - n
    mean = F.greatest(
        F.least((F.col("alpha") - n_bad) / n_other, F.lit(1 - 1e-9)), F.lit(1e-9)
    )

    # Intraclass correlation between a group's pages, minus the part due to uncertainty in the parent's mean.
    cross_products = (
        (n_bad - n * mean) ** 2 - n_bad * (1 - mean) ** 2 - (n - n_bad) * mean**2
    )
    correlation = cross_products / (n * (n - 1) * mean * (1 - mean)) - 1 / (n_other + 1)
    weight = F.least(n - 1, n_other, F.lit(FULL_WEIGHT_PAGES))
    mean_correlation = (
        groups.where(n > 1).agg(F.sum(weight * correlation) / F.sum(weight)).first()[0]
    )
    strength = DEFAULT_PRIOR
    if mean_correlation is not None:
        strength = max(
            1 / max(mean_correlation, 1 / (STRONGEST_PRIOR + 1)) - 1, WEAKEST_PRIOR
        )

    # Use a beta prior whose variance covers both between-group variance and uncertainty in the parent's mean.
    concentration = strength * n_other / (strength + n_other + 1)
    return (concentration * mean + n_bad).alias("alpha"), (
        concentration * (1 - mean) + (n - n_bad)
    ).alias("beta")


def _with_domain_hierarchy(
    hosts: DataFrame, shared_suffixes: Sequence[str]
) -> DataFrame:
    """Add each host's `site`, registered `domain` and `suffix`. An IP address is treated as its own domain."""
    site = F.regexp_replace(F.substring_index("host", "@", -1), r"\.?(?::[0-9]*)?$", "")
    last_two_labels = F.substring_index("site", ".", -2)
    is_ip = F.col("site").rlike(NUMERIC_HOST_PATTERN)
    has_long_suffix = last_two_labels.rlike(
        COUNTRY_SUFFIX_PATTERN
    ) | last_two_labels.isin(list(shared_suffixes))
    domain = (
        F.when(is_ip, F.col("site"))
        .when(has_long_suffix, F.substring_index("site", ".", -3))
        .otherwise(last_two_labels)
    )
    suffix = (
        F.when(is_ip, "numeric")
        .when(has_long_suffix, last_two_labels)
        .otherwise(F.substring_index("site", ".", -1))
    )
    return hosts.withColumn("site", site).withColumns(
        {"domain": domain, "suffix": suffix}
    )


def _parse_host_and_path() -> tuple[Column, Column]:
    host, path = (
        F.coalesce(F.regexp_extract("url", HOST_AND_PATH_PATTERN, group), F.lit(""))
        for group in (1, 2)
    )
    return ascii_lower(host).alias("host"), path.alias("path")


def _with_best_rule(pages: DataFrame, hosts: DataFrame, rules: DataFrame) -> DataFrame:
    """Add each page's host columns and a `best` struct with its highest-precedence `rule` and `verdict`.

    Paths are truncated to the length of the host's longest rule path, as `lead`. These are deduplicated,
    expanded into one prefix per rule path length, and joined to the rules.
    """
    rule_keys = ascii_lower(F.col("host")).alias("parent"), F.coalesce(
        "path", F.lit("")
    ).alias("prefix")
    deduped_rules = materialize(
        rules.groupBy(*rule_keys).agg(F.max("verdict").alias("verdict"))
    )
    host_parents = materialize(_find_parents_with_rules(hosts, deduped_rules))
    max_lengths = host_parents.groupBy("host").agg(
        F.max(F.array_max("lengths")).alias("reach")
    )
    host_lookup = materialize(hosts.join(max_lengths, "host", "left"))
    keyed_pages = lookup_join(pages, host_lookup, "host").withColumn(
        "lead", F.left("path", F.zeroifnull("reach"))
    )

    prefixes = F.array_distinct(
        F.transform("lengths", lambda length: F.left("lead", length))
    )
    candidates = lookup_join(
        keyed_pages.select("host", "lead").distinct(), host_parents, "host", "inner"
    )
    matches = lookup_join(
        candidates.withColumn("prefix", F.explode(prefixes)),
        deduped_rules,
        ["parent", "prefix"],
        "inner",
    )
    rule = F.concat("parent", "prefix")
    precedence = F.struct(
        F.length(rule), F.length("parent"), "verdict", rule.alias("rule")
    )
    best_matches = matches.groupBy("host", "lead").agg(F.max(precedence).alias("best"))
    return lookup_join(keyed_pages, materialize(best_matches), ["host", "lead"])


def _find_parents_with_rules(hosts: DataFrame, rules: DataFrame) -> DataFrame:
    """Pair each `host` with every `parent` domain that has rules, itself included, and their distinct path `lengths`."""
    max_depth = rules.agg(F.max(F.size(F.split("parent", r"\.")))).first()[0] or 1
    parents = F.transform(
        F.sequence(F.lit(1), F.least(F.size(F.split("host", r"\.")), F.lit(max_depth))),
        lambda depth: F.call_function(
            "substring_index", F.col("host"), F.lit("."), -depth
        ),
    )
    lengths = rules.groupBy("parent").agg(
        F.collect_set(F.length("prefix")).alias("lengths")
    )
    return lookup_join(
        hosts.select("host", F.explode(parents).alias("parent")),
        lengths,
        "parent",
        "inner",
    )
