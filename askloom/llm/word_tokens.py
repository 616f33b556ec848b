"""Fast encoding with a ``tokenizers`` BPE model that lower-cases and marks the ends of words."""

from __future__ import annotations

import functools
import itertools
import os
import re
import string
import unicodedata
from collections.abc import Sequence

import numpy as np
from tokenizers import Tokenizer, pre_tokenizers

from askloom.llm.word_memo import WordCache

_WORDS_PER_LINE = 64
_SENTENCE_MARKS = (".", "!", "?", '."', ".)", "…", "。", "！", "？")
# The top bit of a remembered id says that a sentence ends after it.
_SENTENCE_END_FLAG = 2**31

# Small Latin letters, of which most words consist.
_PLAIN_LETTERS = "".join(filter(str.islower, map(chr, range(256))))
_PLAIN_WORD = re.compile(f"[{_PLAIN_LETTERS}]+")

# Each byte's class. A word ends before a space, and between a letter and a mark.
_SPACE, _OTHER, _LETTER, _MARK = range(4)
_WHITESPACE_BYTE_CLASSES = bytes(
    _SPACE if chr(code) in string.whitespace else _OTHER for code in range(256)
)
_LETTER_AND_PUNCTUATION_CLASSES = dict.fromkeys(
    string.ascii_lowercase, _LETTER
) | dict.fromkeys(string.punctuation, _MARK)
_LETTER_AND_PUNCTUATION_CLASSES["'"] = _OTHER
_ALL_BYTE_CLASSES = bytes(
    _LETTER_AND_PUNCTUATION_CLASSES.get(chr(code), _WHITESPACE_BYTE_CLASSES[code])
    for code in range(256)
)


class WordTokenizer:
    """Gives the ids that the model gives a whole text, but asks it only about unseen words.

    That is exact for a model that drops white space, ignores case, and keeps letters apart from
    punctuation. Any other is refused.
    """

    def __init__(self, definition: str) -> None:
        # A task has one core, and a pool of threads would only spin.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._model = Tokenizer.from_str(definition)
        self._model.no_truncation()
        self._model.no_padding()
        suffix = getattr(self._model.model, "end_of_word_suffix", None)
        whole, *apart = _ids(
            self._model, [" So,  IT\ngoes.", "so", ",", "it", "goes", "."]
        )
        if not suffix or whole != list(itertools.chain(*apart)):
            raise ValueError(
                "The tokenizer must drop white space and case, and mark word ends"
            )
        vocabulary = self._model.get_vocab()
        self._ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self._ends_word[
            [n for token, n in vocabulary.items() if token.endswith(suffix)]
        ] = True
        added = self._model.get_added_tokens_decoder().values()
        self._special = [token.content.encode().lower() for token in added]
        self._plain_model = _strip_preprocessing(self._model)
        self._memo = WordCache(self._encode_words)

    def encode(
        self, texts: Sequence[bytes]
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The texts' ids, without special tokens, and where texts and sentences end in them."""
        simplified, classes = zip(*map(self._simplified, texts))
        kinds = np.frombuffer(bytes([_SPACE]).join([b"", *classes, b""]), np.uint8)
        seams = (kinds[:-1] == _LETTER) & (kinds[1:] == _MARK)
        spaces = kinds == _SPACE
        starts = (seams | (spaces[:-1] > spaces[1:])).nonzero()[0] + 1
        ends = (seams | (spaces[:-1] < spaces[1:])).nonzero()[0] + 1
        flagged, totals = self._memo.expand(b" ".join([b"", *simplified]), starts, ends)
        words = np.searchsorted(
            starts, np.cumsum([len(text) + 1 for text in simplified])
        )
        sentence_ends = (flagged >= _SENTENCE_END_FLAG).nonzero()[0] + 1
        return (
            flagged & (_SENTENCE_END_FLAG - 1),
            np.append(0, totals)[words],
            sentence_ends,
        )

    def _simplified(self, text: bytes) -> tuple[bytes, bytes]:
        """A text with the same ids and the classes of its bytes, for as few words as possible.

        A text stays as it is if case or marks could matter: to a special token, or to how its
        accents compose.
        """
        lowered = text.lower()
        forms = (form.decode(errors="replace") for form in (text, lowered))
        composed = text.isascii() or all(
            unicodedata.is_normalized("NFC", form) for form in forms
        )
        if composed and not any(token in lowered for token in self._special):
            return lowered, lowered.translate(_ALL_BYTE_CLASSES)
        return text, text.translate(_WHITESPACE_BYTE_CLASSES)

    def _encode_words(
        self, words: list[bytes]
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Plain words go to the model in lines, if each has one end, and others one by one."""
        texts = [word.decode(errors="replace") for word in words]
        plain = np.fromiter(
            map(bool, map(_PLAIN_WORD.fullmatch, texts)), bool, len(texts)
        )
        lines = map(
            " ".join,
            itertools.batched(itertools.compress(texts, plain), _WORDS_PER_LINE),
        )
        ids = [n for line in lines for n in _ids(self._plain_model, [line])[0]]
        bounds = np.zeros((2, len(texts)), np.int64)
        ends = self._ends_word[ids].nonzero()[0] + 1
        if len(ends) == plain.sum():
            bounds[:, plain] = np.append(0, ends)[:-1], ends
        others = (bounds[1] == 0).nonzero()[0].tolist()
        for place, own in zip(
            others, _ids(self._model, [texts[place] for place in others])
        ):
            if own and texts[place].endswith(_SENTENCE_MARKS):
                own[-1] |= _SENTENCE_END_FLAG
            bounds[:, place] = len(ids), len(ids) + len(own)
            ids += own
        return np.array(ids, np.uint32), bounds[0], bounds[1] - bounds[0]


@functools.lru_cache(maxsize=1)
def load_word_tokenizer(definition: str) -> WordTokenizer:
    """The tokenizer for a JSON definition. A worker keeps it, with its memo, from task to task."""
    return WordTokenizer(definition)


def _ids(model: Tokenizer, texts: list[str]) -> list[list[int]]:
    return [one.ids for one in model.encode_batch_fast(texts, add_special_tokens=False)]


def _strip_preprocessing(model: Tokenizer) -> Tokenizer:
    """A copy that only splits at spaces and is twice as fast, if plain words come out the same."""
    bare = Tokenizer(model.model)
    to_bytes = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
    bare.pre_tokenizer = pre_tokenizers.Sequence(
        [pre_tokenizers.WhitespaceSplit(), to_bytes]
    )
    probe = [f"{_PLAIN_LETTERS} {' '.join(_PLAIN_LETTERS)}"]
    return bare if _ids(bare, probe) == _ids(model, probe) else model
