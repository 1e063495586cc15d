"""Greedy WordPiece token counting in linear time.

Greedy tokenization repeatedly takes the longest piece that matches the start of the remaining word. A naive
implementation is quadratic in the word length. This module uses the automaton of Song et al., "Fast WordPiece
Tokenization" (2021): a vocabulary trie in which each node stores a failure link, followed when the next byte matches
no child, and the number of tokens emitted by following it. Each byte is read once and pieces are never materialized.
"""

from collections import deque
from collections.abc import Callable, Iterable
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct, try_divide

from isotherm.llm.per_text import map_texts

ROOT, NOWHERE = 0, -1
# Trie edges keyed by node * 256 + byte, then each node's failure link and the number of tokens that link pops.
Automaton = tuple[dict[int, int], list[int], list[int]]
COUNTS_TYPE = pa.struct(
    [("n_words", pa.int64()), ("n_tokens", pa.int64()), ("n_unknown", pa.int64())]
)
REMEMBERED_WORDS, LONGEST_REMEMBERED = 2**18, 64


def count_tokens(docs: DataFrame, vocabulary: Iterable[bytes]) -> DataFrame:
    """Add ``n_words``, ``n_tokens`` and ``n_unknown`` for each row's full ``text``, in one pass without a shuffle.

    Word-initial pieces in ``vocabulary`` have a leading space. Words are split on ASCII whitespace and may be of
    any length. A word that greedy matching cannot tokenize counts as one token and is included in ``n_unknown``.

    Null or empty text has zero words. Returns one row per input row. Other columns are preserved unless their
    names collide with an output column.
    """
    automaton = docs.sparkSession.sparkContext.broadcast(build_automaton(vocabulary))
    counts = map_texts(
        col("text"), lambda: _make_token_counter(automaton.value), COUNTS_TYPE
    )
    counts_df = docs.drop(*COUNTS_TYPE.names).select(
        struct("*").alias("document"), counts.alias("counts")
    )
    return counts_df.select("document.*", "counts.*")


def aggregate_token_counts(counts_df: DataFrame, *keys: str) -> DataFrame:
    """Return document, word and token totals and tokens per word, grouped by ``keys`` (e.g. source or language)."""
    totals_df = counts_df.groupBy(*keys).agg(
        count("*").alias("documents"),
        *(F.sum(name).alias(name) for name in COUNTS_TYPE.names),
    )
    return totals_df.withColumn("tokens_per_word", try_divide("n_tokens", "n_words"))


def build_automaton(vocabulary: Iterable[bytes]) -> Automaton:
    """Build the vocabulary trie, then compute its failure links and pop counts breadth-first."""
    children: list[dict[int, int]] = [{}]
    terminal_nodes = set()
    for piece in sorted(vocabulary):
        node = ROOT
        for byte in piece:
            node = children[node].setdefault(byte, len(children))
            if node == len(children):
                children.append({})
        terminal_nodes.add(node)

    failure_links = [NOWHERE] * len(children)
    pop_counts = [0] * len(children)
    queue = deque([ROOT])
    while queue:
        parent = queue.popleft()
        for byte, node in children[parent].items():
            queue.append(node)
            if node in terminal_nodes:
                failure_links[node], pop_counts[node] = ROOT, 1
                continue
            fallback = failure_links[parent]
            n_popped = pop_counts[parent]
            while fallback != NOWHERE and byte not in children[fallback]:
                fallback, n_popped = (
                    failure_links[fallback],
                    n_popped + pop_counts[fallback],
                )
            if fallback != NOWHERE:
                failure_links[node], pop_counts[node] = (
                    children[fallback][byte],
                    n_popped,
                )
    edges = {
        parent << 8 | byte: node
        for parent, outgoing in enumerate(children)
        for byte, node in outgoing.items()
    }
    return edges, failure_links, pop_counts


def count_word_tokens(automaton: Automaton, word: bytes) -> int:
    """Return the number of tokens in the greedy tokenization of ``word``, or 0 if it cannot be tokenized."""
    edges, failure_links, pop_counts = automaton
    node, n_tokens = ROOT, 0
    for byte in b" " + word:
        while (child := edges.get(node << 8 | byte)) is None:
            node, n_tokens = failure_links[node], n_tokens + pop_counts[node]
            if node == NOWHERE:
                return 0
        node = child
    while node > ROOT:
        node, n_tokens = failure_links[node], n_tokens + pop_counts[node]
    return n_tokens if node == ROOT else 0


def _make_token_counter(automaton: Automaton) -> Callable[[str], tuple[int, int, int]]:
    cached_count = lru_cache(REMEMBERED_WORDS)(
        lambda word: count_word_tokens(automaton, word)
    )

    def count_text_tokens(text: str) -> tuple[int, int, int]:
        token_counts = [
            (
                cached_count(word)
                if len(word) <= LONGEST_REMEMBERED
                else count_word_tokens(automaton, word)
            )
            for word in text.encode().split()
        ]
        n_unknown = token_counts.count(0)
        return len(token_counts), sum(token_counts) + n_unknown, n_unknown

    return count_text_tokens
