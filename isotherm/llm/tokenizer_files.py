"""Load vocabularies and build encoders from public tokenizer files."""

import json
import os
import re
from collections.abc import Callable
from functools import cache
from pathlib import Path

import numpy as np
import tiktoken
from tokenizers import Tokenizer

TOKEN_ID_DTYPE = np.dtype("<u4")
# The byte-level split pattern without its lookahead, which leaves the last character of a whitespace run for the
# next word. That split is applied beforehand so the regex can run as a finite automaton, which is twice as fast.
BYTE_LEVEL_SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+"
)
WHITESPACE_CHARS = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
WHITESPACE_RUN_END_PATTERN = re.compile(
    f"[{WHITESPACE_CHARS}][{WHITESPACE_CHARS}][^{WHITESPACE_CHARS}]"
)


def tokenizer_path(name: str) -> str:
    """Return the path to ``name`` in the directory set by the ``TOKENIZER_DIR`` environment variable."""
    if "TOKENIZER_DIR" not in os.environ:
        raise RuntimeError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def read_vocabulary(path: str) -> set[bytes]:
    """Read the pieces of a byte-level ``tokenizer.json`` or a WordPiece ``vocab.txt`` (continuation prefix ``##``).

    Word-initial pieces are returned with a leading space.
    """
    content = Path(path).read_text(encoding="utf-8")
    if path.endswith(".json"):
        return set(_decode_byte_level_vocabulary(json.loads(content)))
    return {
        (piece[2:] if piece.startswith("##") else " " + piece).encode()
        for piece in content.split()
    }


def make_encoder(tokenizer_json: str) -> Callable[[str], np.ndarray]:
    """Build an encoder that matches the ``tokenizers`` ids for this ``tokenizer.json``, adding no special tokens.

    Plain byte-level BPE uses ``tiktoken``, which produces the same ids several times faster. Other tokenizers, and
    texts that contain a literal special token, fall back to ``tokenizers``.
    """
    get_tokenizer = cache(lambda: Tokenizer.from_str(tokenizer_json))

    def encode(text: str) -> np.ndarray:
        return np.array(
            get_tokenizer().encode(text, add_special_tokens=False).ids, TOKEN_ID_DTYPE
        )

    config = json.loads(tokenizer_json)
    if not _is_plain_byte_bpe(config):
        return encode
    ranks = _decode_byte_level_vocabulary(config)
    special_tokens = {token["content"]: token["id"] for token in config["added_tokens"]}
    bpe = tiktoken.Encoding(
        "byte-level",
        pat_str=BYTE_LEVEL_SPLIT_PATTERN,
        mergeable_ranks=ranks,
        special_tokens=special_tokens,
    )

    def encode_with_tiktoken(text: str) -> np.ndarray:
        if any(token in text for token in special_tokens):
            return encode(text)
        offsets = [
            0,
            *(match.start() + 1 for match in WHITESPACE_RUN_END_PATTERN.finditer(text)),
            len(text),
        ]
        parts = [
            bpe.encode_to_numpy(text[start:end], disallowed_special=())
            for start, end in zip(offsets, offsets[1:])
        ]
        return np.concatenate(parts, dtype=TOKEN_ID_DTYPE)

    return encode_with_tiktoken


def _decode_byte_level_vocabulary(config: dict) -> dict[bytes, int]:
    """Map each piece's raw bytes to its token id, excluding added tokens.

    Byte-level files store printable bytes as themselves and map the rest to code points starting at 256.
    """
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    byte_decoder = dict(
        enumerate((byte for byte in range(256) if byte not in printable), 256)
    )
    special_tokens = {token["content"] for token in config["added_tokens"]}
    vocabulary = config["model"]["vocab"]
    return {
        piece.translate(byte_decoder).encode("latin-1"): vocabulary[piece]
        for piece in vocabulary.keys() - special_tokens
    }


def _is_plain_byte_bpe(config: dict) -> bool:
    """Return whether the tokenizer is BPE with only byte-level pre-tokenization and ids ordered by merge rank."""
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = (
        *(config[step] for step in ("normalizer", "truncation", "padding")),
        *(
            model.get(option)
            for option in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        ),
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
    )
    if (
        model["type"] != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or any(unsupported_options)
    ):
        return False
    merged_ids = [
        model["vocab"]["".join(merge).replace(" ", "")] for merge in model["merges"]
    ]
    return merged_ids == sorted(merged_ids) and len(
        _decode_byte_level_vocabulary(config)
    ) == 256 + len(merged_ids)
