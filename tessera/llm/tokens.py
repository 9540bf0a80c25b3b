"""Token ids of whole texts, word by word."""

from __future__ import annotations

import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tessera.llm.words import ranges

#: Distinct runs of letters, digits or other characters remembered by a Python worker, which
#: keeps them (about 200 bytes each) while it works for other stages.
CACHED_RUNS = 250_000

# Words of these characters, without "<|", are cut by the tokenizer into runs of letters,
# single digits and runs of other characters, whatever their case.
_PLAIN = "^[!-&(-~À-ÖØ-öø-ÿ]+$"
_RUN = "([a-zß-öø-ÿ]+|[0-9]|[^a-z0-9ß-öø-ÿ]+)"


@lru_cache(maxsize=1)
def word_tokenizer(json: str) -> WordTokenizer:
    """The tokenizer of this process, with what it learnt in earlier tasks."""
    return WordTokenizer(json)


def tokenizer_json(path: str) -> str:
    with open(path, encoding="utf-8") as file:
        return file.read()


class WordTokenizer:
    """Encodes texts with a lower-casing tokenizer that never joins letters, digits and other
    characters, or words across white space.

    Texts are cut into words, and distinct words into runs, by Arrow. Each distinct run is
    encoded once and its ids are looked up afterwards, which gives the same ids as encoding
    whole texts."""

    def __init__(self, json: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(json)
        vocabulary = self.tokenizer.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_word[[i for piece, i in vocabulary.items() if piece.endswith("</w>")]] = True
        self._forget()

    def _forget(self) -> None:
        """Forget all runs but the empty one, which has no ids."""
        self.known = {"": 0}
        self.ids = np.zeros(0, np.uint32)
        self.starts = self.lengths = np.zeros(1, np.int64)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in one array, and the n + 1 offsets of the texts in it."""
        if len(self.known) > CACHED_RUNS:
            self._forget()
        words = pc.ascii_split_whitespace(texts.fill_null(""))
        found = words.flatten().dictionary_encode()
        ids, bounds = self._encode_words(found.dictionary)
        codes = found.indices.to_numpy()
        lengths = np.diff(bounds)[codes]
        ends = np.concatenate([[0], np.cumsum(lengths)])
        return ids[ranges(bounds[codes], lengths)], ends[words.offsets.to_numpy() - words.offsets[0].as_py()]

    def _encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of distinct words, and the n + 1 offsets of the words in them."""
        marked = pc.replace_substring_regex(pc.utf8_lower(words), _RUN, r"\1 ")
        runs = pc.split_pattern(pc.if_else(_is_plain(words), marked, words), " ")
        found = runs.flatten().dictionary_encode()
        distinct = found.dictionary.to_pylist()
        self._learn([run for run in distinct if run not in self.known])
        codes = np.fromiter(map(self.known.__getitem__, distinct), np.int64, len(distinct))[found.indices.to_numpy()]
        lengths = self.lengths[codes]
        ends = np.concatenate([[0], np.cumsum(lengths)])
        return self.ids[ranges(self.starts[codes], lengths)], ends[runs.offsets.to_numpy()]

    def _learn(self, runs: list[str]) -> None:
        """Encodes many plain runs as one text: each ends with the next id that ends a word."""
        if not runs:
            return
        encode = lambda texts: [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        plain = _is_plain(pa.array(runs)).to_numpy(zero_copy_only=False)
        alone, parts = np.flatnonzero(~plain).tolist(), []
        together = np.flatnonzero(plain).tolist()
        for start in range(0, len(together), 4096):
            part = together[start : start + 4096]
            ids = np.array(encode([" ".join([runs[i] for i in part])])[0], np.uint32)
            ends = np.flatnonzero(self.ends_word[ids]) + 1
            if len(ends) == len(part):
                parts.append((part, ids, np.diff(ends, prepend=0)))
            else:
                alone += part
        single = encode([runs[i] for i in alone])
        parts.append((alone, np.array([i for ids in single for i in ids], np.uint32), np.array(list(map(len, single)), np.int64)))
        order = [i for part, _, _ in parts for i in part]
        lengths = np.concatenate([lengths for _, _, lengths in parts])
        self.known.update(zip([runs[i] for i in order], range(len(self.known), len(self.known) + len(runs))))
        self.starts = np.concatenate([self.starts, len(self.ids) + np.cumsum(lengths) - lengths])
        self.lengths = np.concatenate([self.lengths, lengths])
        self.ids = np.concatenate([self.ids, *(ids for _, ids, _ in parts)])


def _is_plain(words: pa.Array) -> pa.Array:
    return pc.and_not(pc.match_substring_regex(words, _PLAIN), pc.match_substring(words, "<|"))
