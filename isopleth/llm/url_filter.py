"""Allow or block web pages using URL rules and host scores from the link graph. Implemented in pure Spark SQL.

The rules label some pages, whose hosts become seeds. Trust propagates from allowed seeds along links, as personalised
PageRank (TrustRank). Distrust propagates from blocked seeds along reversed links, to the hosts that link to them
(Anti-TrustRank). A page that matches no rule is classified by its host's scores.
"""

import math
import string
from collections.abc import Mapping

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import (
    array_distinct,
    ceil,
    coalesce,
    col,
    count,
    create_map,
    explode,
    expr,
    lit,
    regexp_extract,
    regexp_extract_all,
    transform,
    translate,
    when,
)

from isopleth.joins import join_lookup
from isopleth.scratch import materialize
from isopleth.session import repartition_for_parallelism

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
_LINK_HOST_PATTERN = (
    r"""(?i)<a\s(?:[^<>]*?\s)?href\s*+=\s*+["']?\s*+(?:https?:)?//([^/?#"'\s<>]+)"""
)
# Maximum number of labels in a domain name, and therefore in a rule's host.
_MAX_HOST_LABELS = 127
_NODE_KEY = ["forward", "host"]
_LINKS_PER_SALT = 10_000


def build_rule_table(spark: SparkSession, verdicts: Mapping[str, str]) -> DataFrame:
    """Convert ``{"example.org/news/": "block", ...}`` to a DataFrame of ``host``, ``path`` and ``verdict``."""
    if not all(
        "/" in rule and verdict in ("allow", "block")
        for rule, verdict in verdicts.items()
    ):
        raise ValueError(
            "A rule is a host and a path that starts with a slash; its verdict is allow or block."
        )
    verdict_map = create_map(
        *(lit(item) for entry in verdicts.items() for item in entry)
    ).cast("map<string, string>")
    rules = spark.range(0, 1, 1, 1).select(
        explode(verdict_map).alias("rule", "verdict")
    )
    return rules.selectExpr(
        "split_part(rule, '/', 1) AS host",
        "substring(rule, instr(rule, '/')) AS path",
        "verdict",
    )


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    threshold: float = 0.1,
    damping: float = 0.85,
    tolerance: float = 1e-3,
) -> DataFrame:
    """Classify pages (``page_id``, ``url``, ``html``) by ``rules`` (``host``, ``path``, ``verdict``) and their links.

    Returns ``page_id``, ``host``, ``path``, ``rule``, ``verdict``, and the host's ``trust`` and ``distrust`` for each
    input row. A rule matches its host and all subdomains if its path is a prefix of the page's. The longest rule takes
    precedence, with ties broken by the longer host, then in favour of block. If no rule matches, a page is blocked
    when its host's distrust exceeds its trust by at least ``threshold``. A host is seeded with the fractions of its
    pages that rules allow and block, so a fully blocked host starts with a distrust of 1.

    A URL that is null or has no ``://`` gets an empty host and path, is excluded from the graph and is allowed. Null
    HTML has no links; non-null HTML is scanned in full. Rules containing a null are skipped. Duplicate rows are each
    classified and counted, extra columns are ignored, and empty input returns no rows.
    """
    url = coalesce(col("url").cast("string"), lit(""))
    linked_hosts = regexp_extract_all(
        col("html").cast("string"), lit(_LINK_HOST_PATTERN), 1
    )
    parsed = pages.select(
        "page_id",
        _ascii_lower(regexp_extract(url, _HOST_AND_PATH_PATTERN, 1)).alias("host"),
        regexp_extract(url, _HOST_AND_PATH_PATTERN, 2).alias("path"),
        array_distinct(transform(linked_hosts, _ascii_lower)).alias("targets"),
    )
    parsed = materialize(parsed, "pages")
    labelled = materialize(
        _with_matching_rule(parsed.drop("targets"), rules), "ruled-pages"
    )

    seeds = labelled.groupBy("host").agg(
        expr("avg(if(verdict <=> 'allow', 1, 0)) AS trust"),
        expr("avg(if(verdict <=> 'block', 1, 0)) AS distrust"),
    )
    links = parsed.filter("host != ''").selectExpr(
        "host AS source", "explode(targets) AS target"
    )
    scored = join_lookup(
        labelled,
        materialize(compute_host_scores(links, seeds, damping, tolerance), "hosts"),
        "host",
        "left",
    )
    scored = scored.fillna(0.0, ["trust", "distrust"])
    host_verdict = when(col("distrust") - col("trust") >= threshold, "block").otherwise(
        "allow"
    )
    verdict = coalesce("verdict", host_verdict).alias("verdict")
    return scored.select(
        "page_id", "host", "path", "rule", verdict, "trust", "distrust"
    )


def compute_host_scores(
    links: DataFrame, seeds: DataFrame, damping: float = 0.85, tolerance: float = 1e-3
) -> DataFrame:
    """Propagate the ``trust`` and ``distrust`` of each seed ``host`` over ``links`` (``source``, ``target``).

    A host's score is its seed score plus ``damping`` times its neighbours' contributions, where each host splits its
    score evenly among its distinct neighbours. This is personalised PageRank without the normalisation constant, which
    is omitted so that thresholds are independent of graph size. Both scores are propagated in the same jobs, one hop
    per iteration, until each one's frontier mass is at most ``tolerance`` times its initial mass. Hosts that receive
    no score are omitted.
    """
    if not (0 < damping < 1 and 0 < tolerance < 1):
        raise ValueError("Damping and tolerance lie between 0 and 1.")
    bidirectional_expr = (
        "stack(2, true, source, target, false, target, source) AS (forward, host, next)"
    )
    edges = materialize(
        links.filter("source != target").selectExpr(bidirectional_expr).distinct(),
        "host-links",
    )
    seed_mass = seeds.selectExpr(
        "host",
        "stack(2, true, double(trust), false, double(distrust)) AS (forward, mass)",
    )
    seed_mass = seed_mass.filter("mass > 0")
    if edges.isEmpty():
        return seed_mass.groupBy("host").agg(*_score_sums())

    degrees = edges.groupBy(*_NODE_KEY).agg(count("*").alias("degree"))
    degrees = materialize(
        degrees.withColumn("salts", ceil(col("degree") / _LINKS_PER_SALT)), "degrees"
    )
    frontier, initial_totals = _materialize_frontier(
        seed_mass.join(degrees.drop("degree"), _NODE_KEY, "left")
    )
    accumulated = frontier
    salted_edges = _build_salted_edges(edges, degrees, damping)
    try:
        for _ in range(math.ceil(math.log(tolerance, damping))):
            salted_frontier = frontier.selectExpr(
                *_NODE_KEY, "mass", "explode(sequence(0L, salts - 1)) AS salt"
            )
            contributions = salted_edges.join(
                salted_frontier.hint("shuffle_hash"), [*_NODE_KEY, "salt"]
            )
            by_destination = contributions.groupBy(
                "forward", col("next").alias("host"), "salts"
            )
            frontier, frontier_totals = _materialize_frontier(
                by_destination.agg(expr("sum(mass * weight) AS mass"))
            )
            accumulated = accumulated.unionByName(frontier)
            if all(
                frontier_totals[score] <= tolerance * initial_totals[score]
                for score in frontier_totals
            ):
                break
    finally:
        salted_edges.unpersist()
    return accumulated.groupBy("host").agg(*_score_sums())


def _build_salted_edges(
    steps: DataFrame, degrees: DataFrame, damping: float
) -> DataFrame:
    """Return the edges in ``steps`` with their ``weight``, ``salt`` and the destination host's salt count (``salts``).

    The edges are partitioned once and persisted on the executors. Lost partitions are recomputed from a materialized
    table.
    """
    weighted_edges = join_lookup(
        steps, degrees, _NODE_KEY, told_apart_by=["next"]
    ).selectExpr(
        *_NODE_KEY,
        "next",
        f"{damping}d / degree AS weight",
        "pmod(xxhash64(next), salts) AS salt",
    )
    next_salts = degrees.selectExpr("forward", "host AS next", "salts")
    salted_edges = materialize(
        join_lookup(
            weighted_edges,
            next_salts,
            ["forward", "next"],
            "left",
            told_apart_by=["host"],
        ),
        "routes",
    )
    cached_edges = repartition_for_parallelism(
        salted_edges, *_NODE_KEY, "salt"
    ).persist(StorageLevel.DISK_ONLY)
    # Spark only uses a cached table's partitioning once the cache is populated.
    cached_edges.count()
    return cached_edges


def _materialize_frontier(frontier: DataFrame) -> tuple[DataFrame, dict[str, float]]:
    totals = Observation()
    return materialize(frontier.observe(totals, *_score_sums()), "wave"), totals.get


def _score_sums() -> list[Column]:
    directions = {"trust": "forward", "distrust": "NOT forward"}
    return [
        expr(f"coalesce(sum(if({condition}, mass, 0)), 0) AS {score}")
        for score, condition in directions.items()
    ]


def _with_matching_rule(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """Add each page's best matching ``rule`` and its ``verdict``.

    Rules are joined to the suffixes of the distinct hosts, so matching millions of rules takes one equi-join.
    """
    suffixes = (
        pages.filter("host != ''")
        .select("host")
        .distinct()
        .selectExpr(
            "host",
            f"""explode(transform(sequence(1, least(size(split(host, '[.]')), {_MAX_HOST_LABELS})),
            labels -> substring_index(host, '.', -labels))) AS suffix""",
        )
    )
    sortable_rules = (
        rules.select("host", "path", "verdict")
        .dropna()
        .withColumn("host", _ascii_lower(col("host")))
        .selectExpr(
            "host AS suffix",
            "struct(length(host || path), length(host), verdict, path, host || path AS name) AS rule",
        )
    )
    rules_by_host = (
        suffixes.join(sortable_rules, "suffix")
        .groupBy("host")
        .agg(expr("sort_array(collect_set(rule), false) rules"))
    )
    joined = join_lookup(
        pages, materialize(rules_by_host, "host-rules"), "host", "left"
    )
    with_best_rule = joined.withColumn(
        "best", expr("get(filter(rules, rule -> startswith(path, rule.path)), 0)")
    )
    return with_best_rule.selectExpr(
        *pages.columns, "best.name AS rule", "best.verdict"
    )


def _ascii_lower(host: Column) -> Column:
    return translate(host, string.ascii_uppercase, string.ascii_lowercase)
