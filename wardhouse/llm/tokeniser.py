"""Tokenise text with a ``tokenizers`` file, caching token ids per word."""

import re
from array import array
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from wardhouse.llm.words import WordCache, lengths_to_offsets, split_words

# Ids are stored as raw 32-bit integers because Arrow's take is much faster on binary values than on lists.
_IDS_TYPE = pa.binary()
_PLAIN_WORD = r"\A(?P<letters>[A-Za-zÀ-ÖØ-öø-ÿ]+)(?P<marks>[!#-&(-/:;?]*)$"
_SPACING_PROBE = " Two  words,\tthen\r\n\x0b\x0cit's 42 more. "
_PLAIN_PROBES = [
    word
    for code in range(256)
    if re.fullmatch(_PLAIN_WORD, word := f"Words{2 * chr(code)}")
]


class Tokeniser:
    """Encodes batches of texts without special tokens. Two fast paths are each validated on probe inputs before use.

    If the tokenizer ignores whitespace, texts are encoded word by word from a cache. If it also
    normalises Latin letters one character at a time and splits off trailing punctuation, such
    words are passed directly to its model, which saves two thirds of the time spent in the library.
    """

    def __init__(self, definition: bytes):
        self._tokenizer = Tokenizer.from_buffer(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._word_ids = None
        text_ids, *word_ids = self._encode([_SPACING_PROBE, *_SPACING_PROBE.split()])
        if text_ids == b"".join(word_ids):
            self._spelling = {
                ord(word[-1]): self._model_input(word[-1]) for word in _PLAIN_PROBES
            }
            self._piece_ids = WordCache(self._encode_pieces, _IDS_TYPE)
            use_fast_path = self._encode_words(
                _PLAIN_PROBES
            ).to_pylist() == self._encode(_PLAIN_PROBES)
            self._word_ids = WordCache(
                self._encode_words if use_fast_path else self._encode, _IDS_TYPE
            )

    def _encode(self, texts: list[str]) -> list[bytes]:
        return [
            array(
                "I", self._tokenizer.encode(text, add_special_tokens=False).ids
            ).tobytes()
            for text in texts
        ]

    def _model_input(self, text: str) -> str:
        if normaliser := self._tokenizer.normalizer:
            text = normaliser.normalize_str(text)
        pre_tokeniser = self._tokenizer.pre_tokenizer
        return (
            "".join(piece for piece, _ in pre_tokeniser.pre_tokenize_str(text))
            if pre_tokeniser
            else text
        )

    def _encode_pieces(self, pieces: list[str]) -> list[bytes]:
        tokenize = self._tokenizer.model.tokenize
        char_map = self._spelling
        return [
            array(
                "I", [token.id for token in tokenize(piece.translate(char_map))]
            ).tobytes()
            for piece in pieces
        ]

    def _encode_words(self, words: list[str]) -> pa.Array:
        words = pa.array(words, pa.string())
        matches = pc.extract_regex(words, _PLAIN_WORD)
        letters, punctuation = matches.flatten()
        ids = self._piece_ids.lookup(
            pa.concat_arrays([pc.utf8_lower(letters), punctuation]).fill_null("")
        )
        fast_path_ids = pc.binary_join_element_wise(
            ids[: len(words)], ids[len(words) :], b""
        )
        fallback_ids = pa.array(
            self._encode(words.filter(matches.is_null()).to_pylist()), _IDS_TYPE
        )
        return pc.replace_with_mask(fast_path_ids, matches.is_null(), fallback_ids)

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of token ids and the offsets delimiting each text."""
        if self._word_ids:
            words, text_offsets = split_words(texts)
            ids = self._word_ids.lookup(words)
        else:
            ids = pa.array(self._encode(texts.to_pylist()), _IDS_TYPE)
            text_offsets = slice(None)
        token_offsets = lengths_to_offsets(pc.binary_length(ids))[text_offsets] // 4
        return (
            np.frombuffer(ids.buffers()[2], np.uint32, token_offsets[-1]),
            token_offsets,
        )


@lru_cache(maxsize=1)
def load_tokeniser(definition: bytes) -> Tokeniser:
    """Load a tokeniser from its file contents, cached across tasks in each Python worker."""
    return Tokeniser(definition)
