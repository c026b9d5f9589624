"""Encoding of whole texts through a memory of the words already encoded.

Tokenizers that drop white space encode every space-separated word by itself,
so a text's ids are the ids of its words, one after another. Natural text
repeats its words, and each worker therefore encodes a word once and looks it
up afterwards. Most new words differ from known ones only in capitals or in the
punctuation behind them, so these parts are remembered too.
"""

from __future__ import annotations

import functools
import re
from array import array
from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

#: Entries that a memory takes up before its older half is forgotten, and the
#: longest word it takes up; an entry takes about 200 bytes, and never over 400.
MAX_ENTRIES, MAX_LETTERS = 600_000, 40

#: Latin letters, and punctuation that can't combine with what stands around it.
PLAIN = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([!-&(-/:-@\[-`{-~]*)")
LETTERS = re.compile("[a-zß-öø-ÿ]+")


class Recent:
    """A dictionary of bounded size that forgets what wasn't asked for lately.

    When the newer half is full, it becomes the older half, and the older half
    is dropped; what is found in the older half moves to the newer one."""

    def __init__(self, compute: Callable[[list[str]], Iterable[bytes]]):
        self._compute = compute
        self._new: dict[str, bytes] = {}
        self._old: dict[str, bytes] = {}

    def __len__(self) -> int:
        return len(self._new) + len(self._old)

    def look_up(self, keys: list[str]) -> list[bytes]:
        """Values of distinct keys, computed together for those not known."""
        if len(self._new) > MAX_ENTRIES // 2:
            self._new, self._old = {}, self._new
        new, old = self._new, self._old
        out = list(map(new.get, keys))
        if None not in out:
            return out
        missing = [at for at, value in enumerate(out) if value is None]
        names = [keys[at] for at in missing]
        found = {key: value for key in names if (value := old.get(key)) is not None} if old else {}
        unknown = [key for key in names if key not in found] if found else names
        found.update(zip(unknown, self._compute(unknown), strict=True))
        for at, key in zip(missing, names):
            out[at] = value = found[key]
            if len(key) <= MAX_LETTERS:
                new[key] = value
        return out


class WordMemory:
    """Ids of texts, each as little-endian unsigned 32-bit integers.

    ``encode`` turns a list of distinct words into their ids in that form.
    """

    def __init__(self, encode: Callable[[list[str]], list[bytes]]):
        whole, letters, signs = encode(["Ab.,", "ab", ".,"])
        self._apart = whole == letters + signs      # capitals don't count, punctuation stands alone
        self._parts = Recent(encode)
        self._words = Recent(self._join_parts if self._apart else encode)

    def ids(self, texts: pa.Array) -> pa.Array:
        """A binary array with the ids of each text; a null text has none."""
        words = pc.split_pattern(pc.replace_substring(texts.fill_null(""), "\n", " "), " ")
        coded = words.flatten().dictionary_encode()
        known = pa.array(self._words.look_up(coded.dictionary.to_numpy(zero_copy_only=False).tolist()), pa.binary())
        ids = known.take(coded.indices)
        # The ids of all words now lie one behind the other; only the bounds
        # of the words give way to the bounds of the texts.
        _, bounds, data = ids.buffers()
        bounds = np.frombuffer(bounds, np.int32)[words.offsets.to_numpy()]
        return pa.Array.from_buffers(pa.binary(), len(texts), [None, pa.py_buffer(bounds), data])

    def _join_parts(self, words: list[str]) -> list[bytes]:
        pairs = [(m[1].lower(), m[2]) if (m := PLAIN.fullmatch(word)) else (word, "") for word in words]
        parts = list({part for pair in pairs for part in pair})
        ids = dict(zip(parts, self._parts.look_up(parts), strict=True))
        return [ids[a] + ids[b] for a, b in pairs]


@functools.lru_cache(maxsize=2)
def library_memory(definition: str) -> WordMemory:
    """Word ids by the ``tokenizers`` library, kept by a worker between tasks.

    ``definition`` is the JSON text of a tokenizer that drops white space.
    Words of small Latin letters go straight to the library's model if the
    steps before it only spell each letter in the model's own signs.
    """
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    model, cut = tokenizer.model, tokenizer.pre_tokenizer.pre_tokenize_str
    letters = "".join(filter(LETTERS.fullmatch, map(chr, range(256))))
    spelling = {ord(c): "".join(piece for piece, _ in cut(c)) for c in letters}

    def by_model(word: str) -> list[int]:
        return [token.id for token in model.tokenize(word if word.isascii() else word.translate(spelling))]

    direct = (all(spelling[ord(c)] == c for c in letters if c.isascii())
              and by_model(letters) == tokenizer.encode(letters, add_special_tokens=False).ids
              and not any(LETTERS.fullmatch(t.content) for t in tokenizer.get_added_tokens_decoder().values()))

    def encode(words: list[str]) -> list[bytes]:
        found = {w: array("I", by_model(w)).tobytes() for w in words if direct and LETTERS.fullmatch(w)}
        others = [w for w in words if w not in found]
        found.update((w, array("I", e.ids).tobytes()) for w, e in zip(
            others, tokenizer.encode_batch_fast(others, add_special_tokens=False), strict=True))
        return [found[word] for word in words]

    return WordMemory(encode)
