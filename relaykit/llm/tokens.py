"""Token ids of whole texts, by a tokenizer file of the ``tokenizers`` library.

The supported files cut texts at white space before anything else, so the ids of a text are the ids
of its parts between white space, one after the other. A worker keeps the ids of parts it has met
and asks the tokenizer for new ones only, which is several times faster on ordinary prose.
"""

from __future__ import annotations

import os
import re
from array import array
from functools import lru_cache

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from relaykit.llm.text_arrays import Texts

#: Parts remembered by a worker; beyond that it starts anew, with the same ids.
MOST_KNOWN = 600_000

#: Letters with one form in Unicode, then ASCII punctuation: two units for the tokenizer's model.
_PLAIN = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿŒœ]*)([!-/:-@\[-`{-~]*)")


def default_tokenizer() -> str:
    """The tokenizer file used when none is named, from the folder in TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


class _Places(dict):
    """Numbers keys in the order in which they are first looked up."""

    def __missing__(self, key: bytes) -> int:
        self[key] = place = len(self)
        return place


class TextEncoder:
    """Encodes texts as the tokenizer does with ``add_special_tokens=False``."""

    def __init__(self, path: str) -> None:
        self.tokenizer = Tokenizer.from_file(path)
        letters = [chr(c) for c in range(0xC0, 0x180) if _PLAIN.fullmatch(chr(c))]
        self.as_bytes = {ord(c): self.tokenizer.pre_tokenizer.pre_tokenize_str(c)[0][0] for c in letters}
        self._forget()

    def _forget(self) -> None:
        self.places = _Places()
        self.units: dict[str, array] = {}
        self.ids, self.ends = array("I"), array("q", [0])

    def _unit(self, text: str) -> array:
        known = self.units.get(text)
        if known is None:
            found = self.tokenizer.model.tokenize(text.translate(self.as_bytes)) if text else []
            known = self.units[text] = array("I", [t.id for t in found])
        return known

    def _learn(self, parts: list[bytes]) -> None:
        for part in parts:
            text = part.decode()
            plain = _PLAIN.fullmatch(text)
            if plain and "<|" not in text:
                self.ids.extend(self._unit(plain[1].lower()))
                self.ids.extend(self._unit(plain[2]))
            else:
                self.ids.extend(self.tokenizer.encode(text, add_special_tokens=False).ids)
            self.ends.append(len(self.ids))

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in one array, and where each text begins (one more entry than texts).
        Null and empty texts have no ids."""
        if len(self.places) > MOST_KNOWN:
            self._forget()
        texts = Texts(column)
        raw, parts, counts = texts.data.tobytes(), [], [0]
        for begin, end in zip(texts.bounds[:-1].tolist(), texts.bounds[1:].tolist()):
            parts += raw[begin:end].split()
            counts.append(len(parts))
        before = len(self.places)
        places = np.fromiter(map(self.places.__getitem__, parts), dtype=np.int64, count=len(parts))
        if len(self.places) > before:
            new, at = np.unique(places, return_index=True)
            self._learn([parts[i] for i in at[np.searchsorted(new, before):]])
        ends, ids = np.array(self.ends), np.array(self.ids, dtype=np.uint32)
        lengths = ends[places + 1] - ends[places]
        total = np.concatenate([[0], np.cumsum(lengths)])
        source = np.repeat(ends[places] - total[:-1], lengths) + np.arange(total[-1])
        return ids[source], total[counts]


@lru_cache(maxsize=2)
def text_encoder(path: str) -> TextEncoder:
    """One encoder for each worker process and tokenizer file."""
    return TextEncoder(path)


def append_to_each(ids: np.ndarray, bounds: np.ndarray, last: int) -> tuple[np.ndarray, np.ndarray]:
    """Puts the id ``last`` after the ids of every text."""
    return np.insert(ids, bounds[1:], last), bounds + np.arange(len(bounds))
