"""Load public tokenizers. Tokenizer files are read on the driver and serialized with the tasks."""

import json
import os
from pathlib import Path

import numpy as np
import tiktoken
import tokenizers

# The regex that a byte-level BPE tokenizer uses to split text into words before applying merges.
_PRETOKENIZER_PATTERN = r"""(?>'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+)|\s+(?!\S)|\s+"""

# Bytes that map to themselves in a byte-level vocabulary. The rest map to code points starting at U+0100.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]


def vocabulary_path(name: str, tokenizer_dir: str | None = None) -> Path:
    """Return the path of a file in `tokenizer_dir`, which defaults to the TOKENIZER_DIR environment variable."""
    return Path(tokenizer_dir or os.environ["TOKENIZER_DIR"]) / name


class TextEncoder:
    """Encodes text to the same token ids as the `tokenizers` library, without adding special tokens.

    Plain byte-level BPE tokenizers use `tiktoken`, which is ten times as fast. If `special_strings`
    is False, special token strings in the input are encoded as ordinary text.
    """

    def __init__(self, path: str | Path, special_strings: bool = True):
        self._definition = Path(path).read_text(encoding="utf-8")
        self._special_strings = special_strings
        self._fast = _to_tiktoken_encoding(json.loads(self._definition))
        self._general = None

    def encode(self, data: bytes) -> np.ndarray:
        """Return the token ids for UTF-8 text, replacing invalid byte sequences with U+FFFD."""
        text = data.decode(errors="replace")
        if self._fast is None:
            return self._encode_generally(text)
        allowed_special = "all" if self._special_strings else set()
        try:
            return self._fast.encode_to_numpy(
                text, allowed_special=allowed_special, disallowed_special=()
            )
        except ValueError:
            # tiktoken's regex engine fails on about a million consecutive spaces.
            return self._encode_generally(text)

    def _encode_generally(self, text: str) -> np.ndarray:
        if self._general is None:
            self._general = tokenizers.Tokenizer.from_str(self._definition)
            self._general.encode_special_tokens = not self._special_strings
            self._general.no_truncation()
            self._general.no_padding()
        return np.array(
            self._general.encode(text, add_special_tokens=False).ids, np.uint32
        )


def _to_tiktoken_encoding(config: dict) -> tiktoken.Encoding | None:
    """Convert a tokenizer to `tiktoken`. Return None unless it is a plain byte-level BPE with merges in id order."""
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    added_tokens = config["added_tokens"]
    is_plain_bpe = (
        model.get("type") == "BPE"
        and config["normalizer"] is None
        and {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}.items()
        <= pre_tokenizer.items()
        and not any(
            model.get(option)
            for option in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        )
        and not any(
            token[option]
            for token in added_tokens
            for option in ("single_word", "lstrip", "rstrip")
        )
        and all(token["special"] for token in added_tokens)
    )
    if not is_plain_bpe:
        return None

    special_tokens = {token["content"]: token["id"] for token in added_tokens}
    vocab = {
        token: token_id
        for token, token_id in model["vocab"].items()
        if token not in special_tokens
    }
    merge_ids = [vocab["".join(pair).replace(" ", "")] for pair in model["merges"]]
    if merge_ids != sorted(set(merge_ids)) or len(vocab) != 256 + len(merge_ids):
        return None

    codepoint_to_byte = dict(
        enumerate(sorted(set(range(256)) - set(_PRINTABLE_BYTES)), start=0x100)
    )
    ranks = {
        token.translate(codepoint_to_byte).encode("latin-1"): token_id
        for token, token_id in vocab.items()
    }
    return tiktoken.Encoding(
        "byte-level",
        pat_str=_PRETOKENIZER_PATTERN,
        mergeable_ranks=ranks,
        special_tokens=special_tokens,
    )
