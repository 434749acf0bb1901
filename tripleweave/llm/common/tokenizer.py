"""Encoding batches of texts with a ``tokenizers`` vocabulary inside a task."""

import unicodedata
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

# The cache outlives a task, so it is kept in Arrow arrays. As Python objects it would be several times as large.
CACHED_WORDS = 690_000
_CACHE_SCHEMA = pa.schema({"word": pa.large_string(), "ids": pa.large_binary()})
_CACHE_PIECES = 256
_LONGEST_CACHED_WORD = 40
_CHUNK_BYTES = 2 * 2**20
_WORDS_PER_CALL = 128

# The first bytes, in UTF-8, of ASCII letters and digits and of the ranges that hold no white space.
_STARTS_WORD = np.array(
    [
        bytes([byte]).isalnum() or 0xC3 <= byte <= 0xE0 or byte >= 0xE4
        for byte in range(256)
    ]
)
_IS_LETTER = np.array([bytes([byte]).isalpha() for byte in range(256)])
_PROBE_TEXT = "Yes, no.\n\nOne of the  two:\n\n  it's 1 000 000 ü.\t\xa0 In the end , \r\n    a b "


class Encoder:
    """Gives the same ids as ``Tokenizer.encode(text, add_special_tokens=False)``, several times faster.

    Most vocabularies never merge across the space before a word, nor a word with the comma or full stop after it.
    Texts are therefore cut there, and only words that this process has not seen go to the tokenizer. A vocabulary
    for which a probe shows otherwise gets whole texts.
    """

    def __init__(self, tokenizer_file: str):
        self._tokenizer = Tokenizer.from_file(tokenizer_file)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.dtype = np.dtype(
            "<u2" if self._tokenizer.get_vocab_size() <= 2**16 else "<u4"
        )
        self._known = _CACHE_SCHEMA.empty_table()
        self._cuts_words = True
        (probed,) = self.encode(pa.array([_PROBE_TEXT]))
        self._cuts_words = (
            probed.tolist()
            == self._tokenizer.encode(_PROBE_TEXT, add_special_tokens=False).ids
        )

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """The ids of each text, in order. Null counts as empty."""
        texts = texts.cast(pa.large_string()).fill_null("")
        bounds = _get_offsets(texts)
        data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
        chunk_starts = np.flatnonzero(np.diff(bounds[:-1] // _CHUNK_BYTES, prepend=-1))
        for first, stop in pairwise([*chunk_starts, len(texts)]):
            yield from self._encode_chunk(
                data[bounds[first] : bounds[stop]],
                bounds[first : stop + 1] - bounds[first],
            )
            # Arrow would hold on to a chunk's working memory, also while the worker is idle.
            pa.default_memory_pool().release_unused()

    def _encode_chunk(
        self, data: np.ndarray, bounds: np.ndarray
    ) -> Iterator[np.ndarray]:
        is_cut = np.zeros(len(data) + 1, bool)
        if self._cuts_words:
            spaces = np.flatnonzero(data[:-1] == ord(" "))
            is_cut[spaces] = _STARTS_WORD[data[spaces + 1]]
            stops = np.flatnonzero((data == ord(".")) | (data == ord(",")))
            is_cut[stops] = _IS_LETTER[data[stops - 1]]
            is_cut[bounds - 1] = False
        is_cut[bounds] = True
        cuts = np.flatnonzero(is_cut)
        words = pa.LargeStringArray.from_buffers(
            len(cuts) - 1, pa.py_buffer(cuts), pa.py_buffer(data)
        )

        distinct = words.dictionary_encode()
        encoded = self._look_up(distinct.dictionary).take(distinct.indices)
        ends = (
            _get_offsets(encoded)[np.searchsorted(cuts, bounds)] // self.dtype.itemsize
        )
        ids = np.frombuffer(encoded.buffers()[2] or b"", self.dtype, ends[-1])
        return (ids[start:end] for start, end in pairwise(ends.tolist()))

    def _look_up(self, words: pa.Array) -> pa.Array:
        """The packed ids of distinct ``words``."""
        # This way round, the hash table is built from the few words of a chunk and not from the whole cache.
        places = pc.index_in(self._known["word"], value_set=words)
        found = places.drop_null().to_numpy()
        missing = np.delete(np.arange(len(words)), found)
        new_words = words.take(missing)
        new_ids = pa.array(
            self._tokenize(new_words.to_numpy(zero_copy_only=False).tolist()),
            pa.large_binary(),
        )
        ids = pa.concat_arrays(
            [*self._known["ids"].filter(places.is_valid()).chunks, new_ids]
        )
        self._remember(pa.table([new_words, new_ids], schema=_CACHE_SCHEMA))
        return ids.take(np.argsort(np.concatenate([found, missing])))

    def _remember(self, entries: pa.Table) -> None:
        entries = entries.filter(
            pc.less_equal(pc.utf8_length(entries["word"]), _LONGEST_CACHED_WORD)
        )
        if len(self._known) + len(entries) > CACHED_WORDS:
            # Frequent words are met early, so it is the newer entries that make room.
            self._known = self._known[: CACHED_WORDS * 3 // 4]
        self._known = pa.concat_tables([self._known, entries])
        if self._known["word"].num_chunks > _CACHE_PIECES:
            self._known = self._known.combine_chunks()

    def _tokenize(self, words: list[str]) -> list[bytes]:
        packed, plain = [b""] * len(words), []
        for place, word in enumerate(words):
            if (
                self._cuts_words
                and word[0] == " "
                and word[1:2].isalnum()
                and unicodedata.is_normalized("NFKC", word)
            ):
                plain.append(place)
            else:
                ids = self._tokenizer.encode(word, add_special_tokens=False).ids
                packed[place] = np.array(ids, self.dtype).tobytes()
        for first in range(0, len(plain), _WORDS_PER_CALL):
            places = plain[first : first + _WORDS_PER_CALL]
            for place, ids in zip(
                places, self._tokenize_together([words[place] for place in places])
            ):
                packed[place] = ids
        return packed

    def _tokenize_together(self, words: list[str]) -> list[bytes]:
        """Encode words that each begin with a space as one text, which halves the cost, and part the ids again."""
        encoding = self._tokenizer.encode("".join(words), add_special_tokens=False)
        ids = np.array(encoding.ids, self.dtype).tobytes()
        token_ends = list(map(itemgetter(1), encoding.offsets))
        word_ends = list(accumulate(map(len, words), initial=0))
        ends = np.searchsorted(token_ends, word_ends, "right") * self.dtype.itemsize
        return [ids[start:end] for start, end in pairwise(ends.tolist())]


@lru_cache(maxsize=1)
def load_encoder(tokenizer_file: str) -> Encoder:
    """This process's encoder, which later tasks reuse. The file must be at the same path on every executor."""
    return Encoder(tokenizer_file)


def _get_offsets(values: pa.Array) -> np.ndarray:
    return np.frombuffer(
        values.buffers()[1], np.int64, len(values) + 1, 8 * values.offset
    )
