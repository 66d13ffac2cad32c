"""Encoding of texts to token ids with the ``tokenizers`` library."""

import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from windrow.llm.arrays import lengths_to_offsets
from windrow.llm.memo import WordTokenCache

_LATIN_LETTERS = "".join(filter(str.isalpha, map(chr, range(0x100))))
_PLAIN_WORD = re.compile(f"([{_LATIN_LETTERS}]+)([!-&(-/:;?]{{0,3}})")

# A fast path is enabled only if it reproduces the library's ids for this text.
_PROBE_TEXT = (
    f" It's  a\tTest,\r\nof 12 345 spaced ́words .\x0b ΟΔΟΣ <b> {_LATIN_LETTERS}?!) \n"
)


class TokenEncoder:
    """Produces the same ids as the library, without added special tokens, truncation or padding.

    A tokenizer that ignores whitespace encodes each word independently of context, so only uncached
    words are encoded. If it also normalises Latin letters one at a time, plain words are passed
    directly to its model. Together, these fast paths are several times faster than encoding full
    texts.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.vocabulary_size = max(self._tokenizer.get_vocab().values()) + 1

        words = pa.array(_PROBE_TEXT.split())
        self._spellings = self._spell_letters()
        if self._encode_words(words).values.to_pylist() != self._ids(_PROBE_TEXT):
            self._spellings = {}
        can_cache_words = self._encode_words(words).values.to_pylist() == self._ids(
            _PROBE_TEXT
        )
        self._memo = WordTokenCache() if can_cache_words else None

    def _spell_letters(self) -> dict[int, str]:
        """Map each Latin letter to its normalised, pre-tokenized form.

        The mapping is empty if either step is missing or a plain word could contain an added token.
        """
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        if (
            not normalizer
            or not pre_tokenizer
            or any(token.content[0] not in "<[" for token in added_tokens)
        ):
            return {}
        pre_tokenized = map(
            pre_tokenizer.pre_tokenize_str,
            map(normalizer.normalize_str, _LATIN_LETTERS),
        )
        return {
            ord(c): "".join(text for text, _ in splits)
            for c, splits in zip(_LATIN_LETTERS, pre_tokenized)
        }

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        tokenize = self._tokenizer.model.tokenize
        char_map = self._spellings
        ids = []
        offsets = [0]
        punctuation_cache = {"": []}
        for word in words.cast(pa.large_string()).to_numpy(zero_copy_only=False):
            if match := char_map and _PLAIN_WORD.fullmatch(word):
                letters, punctuation = match.groups()
                if punctuation not in punctuation_cache:
                    punctuation_cache[punctuation] = self._ids(punctuation)
                ids += [token.id for token in tokenize(letters.translate(char_map))]
                ids += punctuation_cache[punctuation]
            else:
                ids += self._ids(word)
            offsets.append(len(ids))
        return pa.ListArray.from_arrays(offsets, pa.array(ids, pa.int32()))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        if self._memo is None:
            ids_by_text = [
                np.array(self._ids(text), np.int32) for text in texts.to_pylist()
            ]
            return np.concatenate(ids_by_text), lengths_to_offsets(
                list(map(len, ids_by_text))
            )
        words = pc.ascii_split_whitespace(texts)
        ids, word_offsets = self._memo.encode(words.values, self._encode_words)
        return ids, word_offsets[words.offsets.to_numpy()]
