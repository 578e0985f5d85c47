"""Token ids of many texts at once, from a tokenizer file of the ``tokenizers`` library.

That library defines the ids. For a plain byte-level BPE, which never merges across words, two shortcuts give the
same ids several times faster: each distinct word is encoded once, and by ``tiktoken`` on the file's vocabulary.
"""

import json
import os
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from tokenizers import Tokenizer

from greffe.llm.texts import Ragged, lengths_to_offsets

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
_MAX_WORD_LENGTH = 500
_ID_LIST_TYPE = pa.list_(pa.uint32())
# How a byte-level tokenizer splits a text, and the bytes that its file writes as themselves.
_SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
# The bytes that begin a character which can't be white space. In UTF-8, white space begins with a byte up to
# 0x20 or with one of these four.
_IS_WORD_START = np.array(
    [byte > 0x20 and byte not in (0xC2, 0xE1, 0xE2, 0xE3) for byte in range(256)]
)


def _get_mergeable_ranks(definition: dict) -> dict[bytes, int] | None:
    """The id of each token by its bytes, if this is a plain byte-level BPE whose ids are in the order of merging."""
    splitter = definition["pre_tokenizer"] or {}
    model = definition["model"]
    added = definition["added_tokens"]
    is_plain = (
        (splitter.get("type"), model["type"], definition["normalizer"])
        == ("ByteLevel", "BPE", None)
        and splitter.get("use_regex", True)
        and not splitter["add_prefix_space"]
        and not any(
            model.get(option)
            for option in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        )
        and not any(
            token["lstrip"] or token["rstrip"] or " " in token["content"]
            for token in added
        )
    )
    if not is_plain:
        return None
    byte_of = {chr(byte): byte for byte in _PRINTABLE_BYTES}
    byte_of |= {
        chr(256 + place): byte
        for place, byte in enumerate(sorted({*range(256)} - {*_PRINTABLE_BYTES}))
    }
    ids = model["vocab"]
    merged = ["".join(pair).replace(" ", "") for pair in model["merges"]]
    if not byte_of.keys() <= ids.keys() or any(
        ids[one] >= ids[later] for one, later in zip(merged, merged[1:])
    ):
        return None
    return {bytes(map(byte_of.get, token)): ids[token] for token in [*byte_of, *merged]}


@dataclass(frozen=True)
class TextEncoder:
    """A tokenizer that travels with its tasks, so its file has to exist only where the job is started."""

    definition: str
    added_tokens: tuple[str, ...]
    byte_ranks: dict[bytes, int] | None

    @classmethod
    def from_file(cls, path: str | None = None) -> "TextEncoder":
        """Read a tokenizer file, by default the byte-level one in the folder that ``TOKENIZER_DIR`` names."""
        definition = Path(
            path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
        ).read_text(encoding="utf-8")
        parsed = json.loads(definition)
        return cls(
            definition,
            tuple(token["content"] for token in parsed["added_tokens"]),
            _get_mergeable_ranks(parsed),
        )

    def encode(self, texts: pa.Array | pa.ChunkedArray) -> Ragged:
        """The ids of each whole text, as unsigned 32-bit numbers, with no special tokens added. Null has none."""
        texts = Ragged.from_binary(texts.fill_null(""))
        if not self.byte_ranks:
            return Ragged.from_lists(self._encode_any(texts.to_binary()))
        # White space before an added token is split otherwise than before a word, so texts aren't cut there.
        begins_word = _IS_WORD_START & ~np.isin(
            range(256), [token.encode()[0] for token in self.added_tokens]
        )
        is_cut = np.zeros(len(texts.values) + 1, bool)
        is_cut[:-2] = (texts.values[:-1] == 32) & begins_word[texts.values[1:]]
        is_cut[texts.offsets] = True
        cuts = np.flatnonzero(is_cut)
        parts = Ragged(texts.values, cuts).to_binary().dictionary_encode()

        distinct, (data, starts) = parts.dictionary, Ragged.from_binary(
            parts.dictionary
        )
        sizes, starts = np.diff(starts), starts[:-1]
        is_word = (
            (1 < sizes)
            & (sizes <= _MAX_WORD_LENGTH)
            & (data[starts] == 32)
            & begins_word[np.roll(data, -1)[starts]]
        )
        for token in self.added_tokens:
            is_word &= ~pc.match_substring(distinct, token).to_numpy(
                zero_copy_only=False
            )
        encoded = [
            self._encode_words(distinct.filter(is_word)),
            self._encode_any(distinct.filter(~is_word)),
        ]
        places = np.argsort(np.argsort(~is_word, kind="stable"))
        ids = pa.concat_arrays(encoded).take(places).take(parts.indices)
        first_parts = np.searchsorted(cuts, texts.offsets)
        return Ragged(
            ids.values.to_numpy(), ids.offsets.to_numpy()[first_parts].astype(np.int64)
        )

    def _encode_any(self, parts: pa.Array) -> pa.Array:
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        encodings = (
            tokenizer.encode(part.as_py().decode(), add_special_tokens=False)
            for part in parts
        )
        return pa.array((encoding.ids for encoding in encodings), _ID_LIST_TYPE)

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Words that each begin with a space are encoded as one text, whose ids are then parted by their bytes."""
        encoding = tiktoken.Encoding(
            "",
            pat_str=_SPLIT_PATTERN,
            mergeable_ranks=self.byte_ranks,
            special_tokens={},
        )
        n_bytes = np.bincount(
            list(self.byte_ranks.values()), list(map(len, self.byte_ranks))
        ).astype(np.int64)
        data, offsets = Ragged.from_binary(words)
        ids = np.array(encoding.encode_ordinary(data.tobytes().decode()), np.uint32)
        return pa.ListArray.from_arrays(
            np.searchsorted(lengths_to_offsets(n_bytes[ids]), offsets), ids
        )
