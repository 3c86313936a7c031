"""Classify pages by URL rules, falling back to link-based host reputation if no rule matches.

Hosts that the rules allow or block seed two personalised PageRanks over the host link graph.
Trust propagates along links, since good hosts rarely link to bad ones (TrustRank; Gyöngyi
et al., 2004). Distrust propagates in reverse, since hosts that link to bad ones are mostly bad
(Anti-TrustRank; Krishnan and Raj, 2006). Distrust is diluted when many hosts link to the same bad
host, so a third score, exposure, measures the share of a host's outlinks that lead to bad hosts.
The implementation uses only DataFrame operations.
"""

from collections.abc import Callable, Iterable
from functools import reduce
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    call_function,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    explode,
    expr,
    greatest,
    isnotnull,
    left,
    lit,
    regexp_extract,
    regexp_extract_all,
    sequence,
    size,
    split,
    struct,
    substring_index,
    transform,
    translate,
    when,
)

from landfall.llm.frames import passes
from landfall.session import CheckpointFn, checkpoint_to_scratch, create_literal_df

ALLOW, BLOCK = "allow", "block"

_SCORE_COLUMNS = ["trust", "distrust", "exposure"]
_URL_PATTERN = r"://([^/?#]*)([^?#]*)"
_LINKED_HOST_PATTERN = (
    r"""(?i)<a\s[^<>]*?(?<![\w-])href\s*=\s*["']?\s*(?:https?:)?//([^/?#"'\s<>]+)"""
)


def create_rule_table(
    spark: SparkSession, rules: Iterable[tuple[str, str]]
) -> DataFrame:
    """A table of rules from a few pairs such as ("block", "example.com/de/")."""
    return create_literal_df(spark, rules, "verdict string, rule string")


def classify_pages(
    pages: DataFrame,
    rules: DataFrame,
    max_distrust: float = 0.05,
    damping: float = 0.85,
    tolerance: float = 1e-3,
) -> DataFrame:
    """Assign a `verdict` of 'allow' or 'block' to each (page_id, url, html) row.

    `host` runs from the first :// to the next /, ? or #, with A-Z lowercased. `path` runs from
    there to the next ? or #. Both are empty if the URL is null or has no ://.

    Each row of `rules` (verdict, rule) specifies a host and a path prefix, and matches that host
    and its subdomains. The longest matching `rule` applies, with block rules winning ties. Rows
    with a null value or an unknown verdict are ignored.

    A host is a blocked seed if rules block most of its pages, and a trusted seed if they allow more
    pages than they block. Crawls rarely contain blocked hosts, so a linked but uncrawled host is
    treated as having the single page /. A page with no matching rule is blocked if its host's
    `distrust` exceeds its `trust`, and its `distrust` or `exposure` exceeds `max_distrust`. See
    `propagate_trust` for the scale of these scores.

    Null HTML has no links, duplicate rows each get a verdict, and other columns are ignored.
    Pages are never truncated, and empty input produces empty output.
    """
    host, path = (
        coalesce(
            regexp_extract(col("url").cast("string"), _URL_PATTERN, group), lit("")
        )
        for group in (1, 2)
    )
    parsed_pages = pages.select(
        "page_id", _ascii_lower(host).alias("host"), path.alias("path"), "html"
    )
    with passes(pages.sparkSession) as checkpoint:
        match_rules = _build_rule_matcher(rules, checkpoint)
        rule_results = checkpoint_to_scratch(match_rules(parsed_pages.drop("html")))
        links = checkpoint(extract_host_links(parsed_pages))
        uncrawled = match_rules(
            checkpoint(_find_uncrawled_home_pages(links, rule_results))
        )
        seeds = _select_seed_hosts(rule_results.drop("page_id").unionByName(uncrawled))
        scores = propagate_trust(links, seeds, damping, tolerance)

    exceeds_threshold = greatest("distrust", "exposure") > max_distrust
    is_suspect = exceeds_threshold & (col("distrust") > col("trust"))
    verdict = coalesce("verdict", when(is_suspect, BLOCK).otherwise(ALLOW)).alias(
        "verdict"
    )
    scored_pages = rule_results.join(scores, "host", "left").fillna(0.0, _SCORE_COLUMNS)
    return scored_pages.select(
        "page_id", "host", "path", "rule", verdict, *_SCORE_COLUMNS
    )


def extract_host_links(pages: DataFrame) -> DataFrame:
    """Extract distinct (source, target) links between different hosts from (host, html) pages."""
    targets = regexp_extract_all(
        col("html").cast("string"), lit(_LINKED_HOST_PATTERN), 1
    )
    return (
        pages.select(col("host").alias("source"), explode(targets).alias("target"))
        .withColumn("target", _ascii_lower(col("target")))
        .filter("source <> '' AND source <> target")
        .distinct()
    )


def propagate_trust(
    links: DataFrame, seeds: DataFrame, damping: float = 0.85, tolerance: float = 1e-3
) -> DataFrame:
    """Compute `trust`, `distrust` and `exposure` per `host` reachable from seeds (host, trusted).

    Every seed starts with a mass of 1, so scores are comparable across graph sizes. A host retains
    1 - damping of the mass it receives and distributes the rest evenly over its outlinks, or over
    its inlinks for distrust. Exposure propagates like distrust, but each host averages over its
    own outlinks, regardless of the targets' in-degree.

    Iteration stops once the total residual mass is below `tolerance`, which bounds how far any
    score is underestimated. Each iteration is checkpointed, so losing an executor costs at most one.
    """
    if not 0 <= damping < 1 or tolerance <= 0:
        raise ValueError(
            "damping must be at least 0 and below 1, and tolerance above 0"
        )
    join_keys = ["score", "host"]
    with passes(links.sparkSession) as checkpoint:
        edges = checkpoint(links).selectExpr("""stack(
                3,
                'trust', source, target, source,
                'distrust', target, source, target,
                'exposure', target, source, source
            ) AS (score, host, next, divider)""")
        edge_weights = edges.groupBy("score", "divider").agg(
            (damping / count("*")).alias("share")
        )
        edges = checkpoint(
            edges.join(checkpoint(edge_weights), ["score", "divider"]).drop("divider")
        )
        score_type = expr(
            "explode(IF(trusted, array('trust'), array('distrust', 'exposure')))"
        )
        seed_scores = seeds.filter("trusted IS NOT NULL").select(
            score_type.alias("score"), "host"
        )
        residuals = [checkpoint(seed_scores.distinct().withColumn("amount", lit(1.0)))]
        while (residuals[-1].select(F.sum("amount")).first()[0] or 0) >= tolerance:
            contributions = edges.join(residuals[-1], join_keys).groupBy(
                "score", col("next").alias("host")
            )
            residuals.append(
                checkpoint(contributions.agg(expr("sum(amount * share) AS amount")))
            )

        def aggregate_score(score: str) -> Column:
            amount = when(col("score") == score, col("amount")).otherwise(0.0)
            return (F.sum(amount) * (1 - damping)).alias(score)

        by_host = reduce(DataFrame.union, residuals).groupBy("host")
        return checkpoint_to_scratch(by_host.agg(*map(aggregate_score, _SCORE_COLUMNS)))


def _ascii_lower(host: Column) -> Column:
    return translate(host, ascii_uppercase, ascii_lowercase)


def _build_rule_matcher(
    rules: DataFrame, keep: CheckpointFn
) -> Callable[[DataFrame], DataFrame]:
    """Build a function that adds the best matching `rule` and its `verdict` to pages (host, path).

    Both are null if no rule matches. A page is looked up by each domain suffix of its host and each
    path prefix whose length occurs in that domain's rules. The cost per page therefore depends on
    its URL, not on the number of rules for its host.
    """
    rules = keep(
        rules.filter(col("verdict").isin(ALLOW, BLOCK) & isnotnull("rule"))
        .select("verdict", "rule")
        .distinct()
        .withColumn("domain", _ascii_lower(substring_index("rule", "/", 1)))
        .withColumn("prefix", expr("substring(rule, length(domain) + 1)"))
    )
    prefix_lengths = keep(
        rules.groupBy("domain").agg(collect_set(F.length("prefix")).alias("lengths"))
    )
    max_depth = (
        prefix_lengths.select(F.max(size(split("domain", r"\.")))).first()[0] or 1
    )
    domains = transform(
        sequence(lit(1), lit(max_depth)),
        lambda depth: call_function("substring_index", col("host"), lit("."), -depth),
    )
    prefixes = transform("lengths", lambda length: left("path", length))
    # 'block' sorts after 'allow', so it wins ties between rules of equal length.
    best_match = F.max(struct(F.length("rule"), "verdict", "rule")).alias("strongest")

    def match_rules(pages: DataFrame) -> DataFrame:
        # Materializing both sides of the join lets Spark split a skewed domain across tasks.
        lookup_keys = keep(
            pages.select(
                "host", "path", explode(array_distinct(domains)).alias("domain")
            )
            .join(prefix_lengths, "domain")
            .select(
                "host",
                "path",
                "domain",
                explode(array_distinct(prefixes)).alias("prefix"),
            )
        )
        matches = keep(
            lookup_keys.join(rules, ["domain", "prefix"])
            .groupBy("host", "path")
            .agg(best_match)
            .select("host", "path", "strongest.rule", "strongest.verdict")
        )
        return pages.join(matches, ["host", "path"], "left")

    return match_rules


def _find_uncrawled_home_pages(links: DataFrame, pages: DataFrame) -> DataFrame:
    """Return a row with path / for each link target that has no crawled page."""
    target_hosts = links.select(col("target").alias("host")).distinct()
    uncrawled = target_hosts.join(pages.select("host").distinct(), "host", "left_anti")
    return uncrawled.withColumn("path", lit("/"))


def _select_seed_hosts(rule_results: DataFrame) -> DataFrame:
    num_allowed, num_blocked = (
        count_if(col("verdict") == verdict) for verdict in (ALLOW, BLOCK)
    )
    is_trusted = when(num_allowed > num_blocked, True).when(
        2 * num_blocked > count("*"), False
    )
    return (
        rule_results.groupBy("host")
        .agg(is_trusted.alias("trusted"))
        .filter("trusted IS NOT NULL")
    )
