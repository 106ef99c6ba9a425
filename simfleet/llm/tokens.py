"""Token ids of whole texts, by a tokenizer file, a batch of texts at a time."""

from __future__ import annotations

import functools
import string
from array import array
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

#: Words whose ids a Python worker keeps; beyond this it starts afresh.
KEPT_WORDS = 600_000
#: Bytes of a column that are worked on together; a longer value is taken alone.
BYTES_TOGETHER = 8 << 20


def bounded(batches: Iterable[pa.RecordBatch], column: str) -> Iterator[pa.RecordBatch]:
    """The same rows in batches that hold a bounded amount of one column, as values take more room while they are worked on."""
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(), dtype=np.int64)
        first = 0
        while first < batch.num_rows:
            before = ends[first - 1] if first else 0
            last = max(first + 1, int(np.searchsorted(ends, before + BYTES_TOGETHER, side="right")))
            yield batch.slice(first, last - first)
            first = last


class TextEncoder:
    """Encodes texts as the tokenizer does, but each different word only once.

    Where white space merely separates words and case is ignored, a text's ids
    are its words' ids in a row. A tokenizer for which that doesn't hold, and a
    text that may contain a special token, are encoded as a whole.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.known: dict[str, bytes] = {}
        ids = lambda text: self.tokenizer.encode(text, add_special_tokens=False).ids
        self.by_word = ids("Some plain\n words") == ids("some") + ids("plain") + ids("words")
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        #: What the model gets for each Latin, Greek or Cyrillic letter that stays in one piece with its neighbours.
        self.letters: dict[str, str] = {}
        #: Punctuation that always begins a new piece after a letter.
        self.marks = ""
        if self.by_word and self.tokenizer.pre_tokenizer:
            for c in filter(str.isalpha, map(chr, range(0x530))):
                found = self.pieces(f"a{c}a")
                if len(found) == 1 and found[0][0] == found[0][-1] == "a":
                    self.letters[c] = found[0][1:-1]
            self.marks = "".join(c for c in string.punctuation if self.pieces(f"a{c}{c}") == ["a", c + c])

    def pieces(self, word: str) -> list[str]:
        """The parts of a word that the model encodes one by one."""
        normalizer = self.tokenizer.normalizer
        return [p for p, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(normalizer.normalize_str(word) if normalizer else word)]

    def word(self, word: str) -> bytes:
        """The ids of one lower-cased word, four bytes each."""
        ids = self.known.get(word)
        if ids is None:
            start = word.rstrip(self.marks)
            if start != word and start[-1:] in self.letters:
                return self.word(start) + self.word(word[len(start):])
            try:  # letters alone are one piece
                found = [t.id for t in self.tokenizer.model.tokenize("".join(map(self.letters.__getitem__, word)))]
            except KeyError:
                found = self.tokenizer.encode(word, add_special_tokens=False).ids
            if len(self.known) >= KEPT_WORDS:
                self.known.clear()
            self.known[word] = ids = array("I", found).tobytes()
        return ids

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """All ids in a row, each text's followed by ``end_id``, and where each text's begin and end.

        A null text is an empty one.
        """
        texts = pc.fill_null(texts, "")
        whole = np.full(len(texts), not self.by_word)
        for token in self.special:
            whole |= pc.match_substring(texts, token, ignore_case=True).to_numpy(zero_copy_only=False)
        ids, sizes, first = [np.empty(0, np.uint32)], [np.zeros(1, np.int64)], 0
        for i in [*np.flatnonzero(whole).tolist(), len(texts)]:
            if first < i:
                found, lengths = self.encode_words(texts.slice(first, i - first), end_id)
                ids.append(found)
                sizes.append(lengths)
            if i < len(texts):
                ids.append(np.array(self.tokenizer.encode(texts[i].as_py(), add_special_tokens=False).ids + [end_id], dtype=np.uint32))
                sizes.append(np.array([len(ids[-1])]))
            first = i + 1
        return np.concatenate(ids), np.cumsum(np.concatenate(sizes))

    def encode_words(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """All ids of texts that are encoded word by word, and how many each has."""
        words = pc.ascii_split_whitespace(pc.ascii_lower(texts))
        at = words.offsets.to_numpy().astype(np.int64)
        coded = words.flatten().dictionary_encode()
        # The end mark is one more word of each text.
        ids = pa.array([*map(self.word, coded.dictionary.to_numpy(zero_copy_only=False)), array("I", [end_id]).tobytes()], pa.large_binary())
        ends = at[1:] - at[0]
        found = ids.take(pa.array(np.insert(coded.indices.to_numpy(), ends, len(ids) - 1)))
        _, offsets, data = found.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(found) + 1) // 4
        return np.frombuffer(data, np.uint32, offsets[-1]), np.diff(offsets[ends + np.arange(1, len(ends) + 1)], prepend=0)


@functools.lru_cache(maxsize=2)
def encoder(path: str) -> TextEncoder:
    """The encoder that all tasks of one Python worker share."""
    return TextEncoder(path)
