"""Allow or block URLs by host and path, using an equi-join instead of a pattern match per rule.

Each URL is expanded into the ``<host suffix><path prefix>`` expressions that could match a rule. The join
key is the first four bytes of the expression's SHA-256, and matches are verified against the full digest.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.llm.text import ascii_lower
from shelfcast.operators.frames import broadcast_if_small

ALLOW, BLOCK = "allow", "block"
RULE_COLUMNS = ["host", "path", "verdict"]
_HOST_PATH_PATTERN = "://([^/?#]*)([^?#]*)"


def create_rule_table(
    spark: SparkSession, rules: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Create a rules DataFrame from (host, path, verdict) tuples."""
    rules_array = F.lit([list(rule) for rule in rules]).cast("array<array<string>>")
    rules_df = spark.range(1, numPartitions=1).select(
        F.explode(rules_array).alias("rule")
    )
    return rules_df.select(
        *(F.col("rule")[index].alias(name) for index, name in enumerate(RULE_COLUMNS))
    )


def _with_digest(df: DataFrame, input_col: str, digest_col: str) -> DataFrame:
    hashed = df.withColumn(digest_col, F.unhex(F.sha2(input_col, 256)))
    return hashed.withColumn(
        f"{digest_col}_prefix",
        F.conv(F.hex(F.substring(digest_col, 1, 4)), 16, 10).cast("bigint"),
    )


def _url_lookup_expressions(label_counts: list[int], path_lengths: list[int]) -> Column:
    """Build a URL's lookup expressions. Only sizes found in the rules are generated, so long URLs add no cost."""
    hosts = F.transform(
        F.lit(label_counts).cast("array<int>"),
        lambda count: F.call_function(
            "substring_index", F.col("host"), F.lit("."), -count
        ),
    )
    paths = F.transform(
        F.lit(path_lengths).cast("array<int>"), lambda length: F.left("path", length)
    )
    by_host = F.transform(
        hosts, lambda host: F.transform(paths, lambda path: F.concat(host, path))
    )
    return F.array_distinct(F.flatten(by_host))


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW, key: str = "page_id"
) -> DataFrame:
    """Return ``key``, ``host``, ``path``, the best matching ``rule`` and the ``verdict`` for each page's ``url``.

    ``rules`` must have the ``RULE_COLUMNS``. A rule matches its host and all subdomains if the URL path starts with
    the rule's path, which is empty or begins with a slash. The longest rule takes precedence; ties go to block
    rules, then to the lexicographically last. If none matches, ``rule`` is null and the verdict is ``default``.

    A URL that is null or lacks ``://`` has an empty host and path. Pages are deduplicated. Rules without a
    host or verdict are ignored, and a null rule path is treated as empty. Other columns are ignored, and empty
    input returns no rows.
    """
    rules = rules.filter((F.col("host") != "") & F.col("verdict").isNotNull()).fillna(
        {"path": ""}
    )
    sizes = rules.agg(
        F.collect_set(F.size(F.split("host", r"\."))), F.collect_set(F.length("path"))
    ).first()
    rule_keys = rules.select(
        F.concat(ascii_lower("host"), "path").alias("rule"), "verdict"
    )
    rule_keys = broadcast_if_small(_with_digest(rule_keys, "rule", "listed"))

    host, path = (
        F.regexp_extract(F.coalesce("url", F.lit("")), _HOST_PATH_PATTERN, group)
        for group in (1, 2)
    )
    urls = pages.select(key, ascii_lower(host).alias("host"), path.alias("path"))
    url_keys = _with_digest(
        urls.withColumn("expression", F.explode_outer(_url_lookup_expressions(*sizes))),
        "expression",
        "asked",
    )
    candidates = url_keys.join(
        rule_keys, F.col("asked_prefix") == F.col("listed_prefix"), "left"
    )

    precedence = F.struct(
        F.length("rule"), F.col("verdict") == BLOCK, "rule", "verdict"
    )
    verified_match = F.when(F.col("asked") == F.col("listed"), precedence)
    best_matches = candidates.groupBy(*urls.columns).agg(
        F.max(verified_match).alias("winner")
    )
    return best_matches.select(
        *urls.columns,
        "winner.rule",
        F.coalesce("winner.verdict", F.lit(default)).alias("verdict"),
    )
