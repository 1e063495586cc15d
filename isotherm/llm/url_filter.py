"""URL allowlist and blocklist matching using hashed lookup keys.

A rule consists of a host and a path prefix. Each URL is expanded into the host suffix and path prefix combinations
that could match a rule, which turns suffix and prefix matching into a single equi-join. The join key is the first
four bytes of each combination's SHA-256 digest. Matches are verified against the full digest, and the longest
matching rule takes precedence.
"""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    call_function,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    explode,
    from_json,
    left,
    length,
    lit,
    regexp_extract,
    sha2,
    size,
    split,
    struct,
    substring,
    to_json,
    transform,
    translate,
    unhex,
)

from isotherm.llm.expressions import alias_passthrough_columns
from isotherm.operators.lookup import lookup

ALLOW, BLOCK = "allow", "block"
HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    *,
    default: str = ALLOW,
    id_column: str = "page_id",
    prefix_bytes: int = 4
) -> DataFrame:
    """Add ``host``, ``path``, the best matching ``rule`` and its ``verdict`` based on the ``url`` column.

    ``rules`` has the columns ``host``, ``path`` (empty or starting with a slash) and ``verdict``, and may be of
    any size. A rule matches URLs on its host or any subdomain whose path starts with the rule's path. Precedence
    goes to the longest rule, then the longer host, then a block verdict. If no rule matches, ``rule`` is null and
    the verdict is ``default``.

    A URL that is null or lacks ``://`` has an empty host and path. Ports and usernames count as part of the host.
    Returns one row per input row, even with null or duplicate ids. Other columns are preserved unless their names
    collide with an output column. Rules without a host or verdict are ignored, and a null path is treated as empty.
    """
    rules = rules.filter((col("host") != "") & col("verdict").isNotNull()).select(
        _ascii_lower(col("host")).alias("host"),
        coalesce("path", lit("")).alias("path"),
        "verdict",
    )
    url = coalesce("url", lit(""))
    # Include the id in the join key to avoid skew when one URL accounts for much of the table.
    address = struct(
        col(id_column).alias("id"),
        _ascii_lower(regexp_extract(url, HOST_AND_PATH_PATTERN, 1)).alias("host"),
        regexp_extract(url, HOST_AND_PATH_PATTERN, 2).alias("path"),
    )
    aliased_cols, restored_cols = alias_passthrough_columns(
        pages, "host", "path", "rule", "verdict"
    )
    parsed_df = pages.select(*aliased_cols, address.alias("address"))

    lookup_keys_df = parsed_df.select(
        "address", explode(_url_lookup_keys(col("address"), rules)).alias("expression")
    )
    hashed_df = lookup_keys_df.select(
        "address", _digest(col("expression")).alias("digest")
    ).withColumn("prefix", substring("digest", 1, prefix_bytes))
    best_matches_df = (
        lookup(hashed_df, _group_rules_by_hash_prefix(rules, prefix_bytes), ["prefix"])
        .select("address", "digest", explode("candidates").alias("candidate"))
        .filter(col("candidate.digest") == col("digest"))
        .groupBy("address")
        .agg(F.max("candidate").alias("winner"))
    )
    return parsed_df.join(best_matches_df, "address", "left").select(
        *restored_cols,
        "address.host",
        "address.path",
        "winner.rule",
        coalesce("winner.verdict", lit(default)).alias("verdict"),
    )


def _ascii_lower(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _digest(lookup_key: Column) -> Column:
    return unhex(sha2(lookup_key, 256))


def _url_lookup_keys(address: Column, rules: DataFrame) -> Column:
    """Build a lookup key (host suffix plus path prefix) for each distinct rule shape.

    A shape is a rule's host label count and path length. The number of shapes is bounded by the maximum label count
    times the maximum path length, regardless of the number of rules.
    """
    shapes_df = rules.select(
        size(split("host", r"\.")).alias("labels"), length("path").alias("characters")
    )
    shapes_json = (
        shapes_df.distinct()
        .agg(to_json(collect_list(struct("labels", "characters"))))
        .first()[0]
    )

    def build_lookup_key(shape: Column) -> Column:
        host_suffix = call_function(
            "substring_index", address["host"], lit("."), -shape["labels"]
        )
        return concat(host_suffix, left(address["path"], shape["characters"]))

    rule_shapes = from_json(
        lit(shapes_json), "array<struct<labels: int, characters: int>>"
    )
    return array_distinct(transform(rule_shapes, build_lookup_key))


def _group_rules_by_hash_prefix(rules: DataFrame, prefix_bytes: int) -> DataFrame:
    """Group rules by hash prefix into small arrays of structs whose sort order defines precedence."""
    rule = concat("host", "path")
    candidate = struct(
        length(rule).alias("length"),
        length("host").alias("host_length"),
        (col("verdict") == BLOCK).alias("blocks"),
        rule.alias("rule"),
        "verdict",
        _digest(rule).alias("digest"),
    )
    hash_prefix = substring(_digest(rule), 1, prefix_bytes).alias("prefix")
    return rules.groupBy(hash_prefix).agg(collect_set(candidate).alias("candidates"))
