"""Token ids of whole Arrow batches with a tokenizer whose tokens never cross ASCII white space."""

from __future__ import annotations

import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

WORD_TOKENIZER = "word_bpe_49k.json"


def tokenizer_path(folder: str | None = None, name: str = WORD_TOKENIZER) -> str:
    """A vocabulary file in ``folder``, which defaults to the environment's TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


# Special tokens start with this; a word that holds it is encoded as it stands.
SPECIAL = "<|"
# A control character that stands between words; words that hold it are encoded alone.
SEPARATOR = "\x01"
WORDS_PER_TEXT = 64
TEXTS_AT_ONCE = 128
# Beyond this the encoder starts to collect words anew.
REMEMBERED_WORDS = 1 << 19
ASCII_MARKS = r"[!-/:-@\[-`{-~]+"


def gather(ids: np.ndarray, bounds: np.ndarray, which: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate the runs ``ids[bounds[i]:bounds[i + 1]]`` for each ``i`` of ``which``."""
    sizes = np.diff(bounds)[which]
    ends = np.concatenate([[0], np.cumsum(sizes)])
    source = np.arange(ends[-1]) + np.repeat(bounds[:-1][which] - ends[:-1], sizes)
    return ids[source], ends


class WordEncoder:
    """Encode texts word by word, each distinct word once as long as it is remembered.

    Valid for tokenizers that drop white space and treat the words between it
    independently; the ids are then exactly those of encoding the whole text,
    at a fraction of the time, since natural text repeats its words.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.separator_id, = self.tokenizer.encode(SEPARATOR, add_special_tokens=False).ids
        self._forget()

    def _forget(self) -> None:
        self.words, self.ids, self.bounds = pa.array([], pa.string()), np.zeros(0, np.uint32), np.zeros(1, np.int64)

    def encode(self, texts: pa.Array, end_id: int | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and where each text starts in them (one offset more than texts).

        A null text counts as empty.  ``end_id`` is put after every text.
        """
        words = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
        word_bounds = np.asarray(words.offsets).astype(np.int64)
        word_bounds -= word_bounds[0]
        coded = words.flatten().dictionary_encode()
        ids, bounds = self._encode_words(coded.dictionary)
        ids, bounds = gather(ids, bounds, np.asarray(coded.indices))
        bounds = bounds[word_bounds]
        if end_id is not None:
            ids = np.insert(ids, bounds[1:], np.uint32(end_id))
            bounds = bounds + np.arange(len(bounds))
        return ids, bounds

    def _ids(self, texts: list[str]) -> list[np.ndarray]:
        # The library's results take far more room than the ids, so only a few are held at a time.
        return [np.array(e.ids, np.uint32) for start in range(0, len(texts), TEXTS_AT_ONCE)
                for e in self.tokenizer.encode_batch_fast(texts[start:start + TEXTS_AT_ONCE], add_special_tokens=False)]

    def _encode_distinct(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Many words to a text, told apart afterwards by the id of the separator between them."""
        alone = [i for i, w in enumerate(words) if SEPARATOR in w]
        if alone:
            words = words.copy()
            odd = self._ids([words[i] for i in alone])
            for i in alone:
                words[i] = ""
        lines = [f" {SEPARATOR} ".join([*words[i:i + WORDS_PER_TEXT], ""])
                 for i in range(0, len(words), WORDS_PER_TEXT)]
        ids = np.concatenate([np.zeros(0, np.uint32), *self._ids(lines)])
        ends = np.flatnonzero(ids == self.separator_id)
        ids, bounds = np.delete(ids, ends), np.concatenate([[0], ends - np.arange(len(ends))])
        if alone:
            runs = np.split(ids, bounds[1:-1])
            for i, run in zip(alone, odd):
                runs[i] = run
            ids, bounds = np.concatenate(runs), np.concatenate([[0], np.cumsum([len(r) for r in runs])])
        return ids, bounds

    def _remember(self, words: pa.Array) -> np.ndarray:
        """Where the ids of each distinct word are stored, after encoding those that are new."""
        if len(self.words) > REMEMBERED_WORDS:
            self._forget()
        places = pc.index_in(words, value_set=self.words)
        new = pc.is_null(places)
        added = words.filter(new)
        if len(added):
            ids, bounds = self._encode_distinct(added.to_pylist())
            places = np.array(pc.fill_null(places, 0))
            places[np.asarray(new)] = np.arange(len(self.words), len(self.words) + len(added))
            self.words = pa.concat_arrays([self.words, added])
            self.bounds = np.concatenate([self.bounds, bounds[1:] + len(self.ids)])
            self.ids = np.concatenate([self.ids, ids])
        return np.asarray(places)

    def _encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of distinct words, split first into a lower-case core and the marks behind it.

        The tokenizer lower-cases and always cuts between a letter or digit
        and an ASCII mark, so "Word", "word," and "word" share one encoding.
        """
        split = pc.ascii_lower(pc.replace_substring_regex(
            words, r"([\p{L}\p{N}])(" + ASCII_MARKS + ")$", r"\1 \2"))
        special = pc.match_substring(words, SPECIAL)
        if pc.any(special).as_py():
            split = pa.array([w if s else x for s, w, x in zip(
                special.to_pylist(), words.to_pylist(), split.to_pylist())], pa.string())
        parts = pc.split_pattern(split, " ")
        coded = parts.flatten().dictionary_encode()
        places = self._remember(coded.dictionary)[np.asarray(coded.indices)]
        ids, ends = gather(self.ids, self.bounds, places)
        return ids, ends[np.asarray(parts.offsets)]


@lru_cache(maxsize=1)
def word_encoder(path: str) -> WordEncoder:
    """The encoder that all tasks of a Python worker share, with the words that earlier tasks met.

    Loading a vocabulary for every task takes time, and memory that isn't all given back.
    """
    return WordEncoder(path)
