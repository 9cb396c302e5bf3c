"""Evaluate URLs against allow and block rules using a sort-merge range join of built-in operators.

With its host reversed, as in ``org.example./es/``, a rule's key is a prefix of the keys of the URLs
it matches, so it defines an interval of sorted keys. Intervals are either nested or disjoint.
Rules and URLs are sorted together. A sweep line then pushes each rule onto a stack at the start of
its interval and pops it at the end, and each URL matches the rule on top of the stack.

The sweep runs in parallel over key ranges, each seeded with the stack state of the preceding
ranges. Neither side is broadcast, and a skewed host is split across ranges like any other.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_join,
    coalesce,
    col,
    concat,
    desc,
    explode,
    get,
    length,
    lit,
    raise_error,
    regexp_extract,
    reverse,
    sequence,
    size,
    split,
    struct,
    substring,
    transform,
    translate,
    when,
)

from starmart.operators.lookups import lookup
from starmart.operators.ordered import running_last, total, with_preceding
from starmart.sources.scratch import materialize_to_parquet

ALLOW, BLOCK = "allow", "block"
RULE_SCHEMA = "verdict string, host string, path string"

_HOST_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# This byte never occurs in UTF-8, so a prefix followed by it sorts after all keys with that prefix.
_UPPER_BOUND_SUFFIX = b"\xff"


def evaluate_urls(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW
) -> DataFrame:
    """Return each page's ``page_id``, ``url``, ``host``, ``path``, ``rule`` and ``verdict``.

    The host runs from the first ``://`` to a slash, ``?`` or ``#``, with ASCII letters lowercased,
    and the path from there to ``?`` or ``#``. Both are empty if the URL is null or has no ``://``.

    ``rules`` has ``verdict``, ``host`` and ``path`` columns. A rule matches its host and all
    subdomains if its path is a prefix of the URL's path; a null path is treated as empty. The
    longest matching rule wins, with ties broken by the longer host. Among duplicate rules, block
    takes precedence. A rule with no host or verdict, or whose non-empty path lacks a leading slash,
    is ignored. If no rule matches, ``rule`` is null and the verdict is ``default``.

    Each row of ``pages`` produces one output row regardless of its id, and URLs are not truncated.
    Other columns are ignored on both sides, and either table may be empty.
    """
    url = pages["url"].cast("string")
    host, path = (
        regexp_extract(coalesce(url, lit("")), _HOST_PATH_PATTERN, n) for n in (1, 2)
    )
    parsed = pages.select(
        pages["page_id"],
        url.alias("url"),
        _ascii_lower(host).alias("host"),
        path.alias("path"),
    ).withColumn("address", concat("host", "path"))

    intervals = materialize_to_parquet(_build_rule_intervals(rules))
    probes = _build_probe_keys(
        parsed.select("address", "host", "path").distinct(), intervals
    )
    matches = _sweep_intervals(probes, intervals).filter(col("top").isNotNull())
    best_matches = materialize_to_parquet(
        matches.groupBy("address").agg(F.max("top").alias("winner"))
    )
    return lookup(parsed, best_matches, "address", spread_by="page_id").select(
        *parsed.drop("address").columns,
        "winner.rule",
        coalesce("winner.verdict", lit(default)).alias("verdict"),
    )


def _ascii_lower(host: Column) -> Column:
    return translate(host, _UPPER_CASE, _UPPER_CASE.lower())


def _reversed_host_labels() -> Column:
    return reverse(split("host", r"\."))


def _sort_key(labels: Column) -> Column:
    return concat(array_join(labels, "."), lit("."), "path").cast("binary")


def _build_rule_intervals(rules: DataFrame) -> DataFrame:
    """Return each distinct rule's ``key`` and stack ``entry``. The greatest entry has priority."""
    verdict = rules["verdict"].cast("string")
    verdict_error = raise_error(
        concat(lit("a rule must allow or block, not "), verdict)
    )
    rule_name = concat("host", "path")
    entry = struct(
        length(rule_name).alias("length"),
        length("host").alias("host_length"),
        rule_name.alias("rule"),
        "verdict",
    )
    return (
        rules.filter(verdict.isNotNull())
        .select(
            _ascii_lower(rules["host"].cast("string")).alias("host"),
            coalesce(rules["path"].cast("string"), lit("")).alias("path"),
            when(verdict.isin(ALLOW, BLOCK), verdict)
            .otherwise(verdict_error)
            .alias("verdict"),
        )
        .filter(col("host").rlike("^[^/]+$") & substring("path", 1, 1).isin("", "/"))
        .groupBy("host", "path")
        .agg(F.max("verdict").alias("verdict"))
        .select(
            _sort_key(_reversed_host_labels()).alias("key"),
            entry.alias("entry"),
            when(col("path") != "", size(_reversed_host_labels())).alias(
                "labels_before_path"
            ),
        )
    )


def _build_probe_keys(addresses: DataFrame, intervals: DataFrame) -> DataFrame:
    """Return the lookup keys for each address.

    The address's own key matches domain-wide rules. Because the path follows the host in a key,
    matching a parent domain's path rules requires an additional key for that domain.
    """
    max_depth = intervals.agg(F.max("labels_before_path")).first()[0] or 1
    parents = transform(
        sequence(lit(1), lit(max_depth)), lambda n: F.slice("labels", 1, n)
    )
    domains = array_distinct(array_append(parents, col("labels")))
    keys = explode(transform(domains, _sort_key))
    return addresses.withColumn("labels", _reversed_host_labels()).select(
        "address", keys.alias("key")
    )


def _sweep_intervals(probes: DataFrame, intervals: DataFrame) -> DataFrame:
    """Return each probe's ``address`` and the stack's ``top`` at its key (null if empty)."""
    start_events = intervals.select("key", "entry", lit(1).alias("step"))
    end_events = intervals.select(
        concat("key", lit(_UPPER_BOUND_SUFFIX)), lit(None), lit(-1)
    )
    boundaries = materialize_to_parquet(
        _with_running_aggregates(start_events.union(end_events), slot=total("step"))
    )
    max_height = boundaries.agg(F.max("slot")).first()[0] or 1

    # Each stack slot holds the last entry pushed to it, valid while the height exceeds its index.
    slots = range(max_height)
    push_columns = {f"push_{n}": when(col("slot") == n, col("entry")) for n in slots}
    events = boundaries.withColumns(push_columns).drop("entry", "slot")
    events = events.unionByName(
        probes.withColumn("step", lit(0)), allowMissingColumns=True
    )
    slot_aggs = {f"slot_{n}": running_last(f"push_{n}") for n in slots}
    probe_stacks = _with_running_aggregates(
        events, height=total("step"), **slot_aggs
    ).filter(col("step") == 0)
    return probe_stacks.select(
        "address", get(array(*slot_aggs), col("height") - 1).alias("top")
    )


def _with_running_aggregates(events: DataFrame, **running) -> DataFrame:
    """Add running aggregates over preceding events. On equal keys, rule starts sort before URLs."""
    single_group = events.withColumn("sweep", lit(0))
    return with_preceding(single_group, "sweep", ["key", desc("step")], **running).drop(
        "sweep"
    )
