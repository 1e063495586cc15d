"""Column expressions shared by the text operators. All of them run in the JVM."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    coalesce,
    col,
    element_at,
    flatten,
    get,
    lit,
    regexp_extract_all,
    sequence,
    size,
    transform,
    zip_with,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SCAN_BLOCK_SIZE = 128


def split_words(text: Column) -> Column:
    """Split ``text`` on ASCII whitespace. Null text yields an empty array."""
    return regexp_extract_all(coalesce(text, lit("")), lit(WORD_PATTERN), 0)


def alias_passthrough_columns(
    df: DataFrame, *output_cols: str
) -> tuple[list[Column], list[Column]]:
    """Return two projections: one aliases all columns except ``output_cols``, and the other restores their names.

    The temporary aliases avoid name collisions with an operator's intermediate columns and preserve column pruning.
    """
    name_by_alias = {
        f"aside_{index}": name
        for index, name in enumerate(df.drop(*output_cols).columns)
    }
    aliased_cols = [
        col("`{}`".format(name.replace("`", "``"))).alias(alias)
        for alias, name in name_by_alias.items()
    ]
    return aliased_cols, [
        col(alias).alias(name) for alias, name in name_by_alias.items()
    ]


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once. Spark would otherwise re-evaluate it on every lambda call."""
    return transform(array(value), lambda x: func(x))[0]


def exclusive_scan(
    values: Column, combine: Callable[[Column, Column], Column]
) -> Column:
    """Compute the exclusive prefix scan of integer ``values``, starting from 0. ``combine`` must be associative.

    Appending to an array copies it, so long arrays are scanned in blocks.
    """

    def scan(items: Column, initial: Column) -> Column:
        totals = aggregate(
            items,
            array(initial),
            lambda acc, item: array_append(acc, combine(element_at(acc, -1), item)),
        )
        return F.slice(totals, 1, size(items))

    def split_into_blocks(items: Column) -> Column:
        def get_block(start: Column) -> Column:
            padded = transform(
                sequence(start, start + (SCAN_BLOCK_SIZE - 1)),
                lambda index: get(items, index),
            )
            return F.filter(padded, lambda item: item.isNotNull())

        return transform(sequence(lit(0), size(items), lit(SCAN_BLOCK_SIZE)), get_block)

    def scan_blocks(blocks: Column) -> Column:
        totals = transform(blocks, lambda block: aggregate(block, lit(0), combine))
        return flatten(
            zip_with(
                blocks, evaluate_once(totals, lambda sums: scan(sums, lit(0))), scan
            )
        )

    return evaluate_once(evaluate_once(values, split_into_blocks), scan_blocks)
