"""Fast whole-text encoding for tokenizers that split at white space and drop it."""

from __future__ import annotations

from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from parlance.llm.batches import WordEncoder, cut_into_words, id_lists, in_turn, safe_cuts, use_few_threads


@lru_cache(maxsize=1)
def load_encoder(tokenizer_file: str) -> TextEncoder:
    use_few_threads()
    return TextEncoder(Tokenizer.from_file(tokenizer_file))


class TextEncoder:
    """Encodes each distinct word of a batch of texts once.

    A text's ids are those of its words, and a mark after an ASCII letter or digit starts
    a word of its own.  Many words go into one call, with a rare word of the vocabulary
    between them to tell their ids apart.  The strings of special tokens stay whole.
    """
    PER_CALL = 2000

    def __init__(self, tokenizer: Tokenizer):
        self.tokenizer = tokenizer
        self.by_word = WordEncoder(self._encode_words)
        self.special = [token.content for token in tokenizer.get_added_tokens_decoder().values()]
        self.cuts = safe_cuts(token.encode() for token in self.special)
        self.ignores_case = self._ids(["A Q"]).tolist() == self._ids(["a q"]).tolist()
        if self._ids([" a b."]).tolist() != self._ids(["a", "b", "."]).tolist():
            raise ValueError("the tokenizer must split at white space and marks, and drop white space")
        suffix = tokenizer.model.end_of_word_suffix or ""
        self.rare, self.rare_id = next(
            (word, i) for i in range(tokenizer.get_vocab_size(with_added_tokens=False) - 1, -1, -1)
            if (word := tokenizer.id_to_token(i).removesuffix(suffix)).isalpha() and self._ids([word]).tolist() == [i])

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """The ids of texts without nulls."""
        if self.ignores_case:  # fewer distinct words, but special tokens mind their case
            lower = pc.ascii_lower(texts)
            for token in self.special:
                lower = pc.if_else(pc.match_substring(lower, token.lower()), texts, lower)
            texts = lower
        return self.by_word(cut_into_words(texts, self.cuts))

    def _ids(self, texts: list[str]) -> np.ndarray:
        encode = partial(self.tokenizer.encode_batch_fast, add_special_tokens=False)
        return np.concatenate([np.zeros(0, np.int32), *(np.array(e.ids, np.int32) for e in in_turn(encode, texts))])

    def _encode_words(self, words: list[str]) -> pa.ListArray:
        between = f"\n{self.rare}\n"
        ids = self._ids([between.join([*words[i:i + self.PER_CALL], ""]) for i in range(0, len(words), self.PER_CALL)])
        marks = np.flatnonzero(ids == self.rare_id)
        if len(marks) != len(words):  # a word of the text holds the rare one
            return id_lists([self._ids([w]) for w in words])
        offsets = np.concatenate([[0], marks - np.arange(len(marks))]).astype(np.int32)
        return pa.ListArray.from_arrays(offsets, np.delete(ids, marks))
