"""Encode texts to token ids, with a cache so each distinct word is tokenized only once."""

import json
import re
from functools import cached_property
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from tokenizers import Tokenizer

from riskloom.llm.batches import byte_view, iter_chunk_slices, offsets_of, concat_ranges
from riskloom.llm.words import CACHE_BLOCK_BYTES, hash_spans

# Each worker caches one segment's token ids per slot, and resets the cache at CACHE_IDS ids.
CACHE_SLOTS, CACHE_IDS = 1 << 21, 1 << 23
# Maximum number of uncached segments per tokenizer call.
PARTS_PER_CALL = 256
# UTF-8 lead bytes of whitespace characters, other than the bytes up to 0x20.
SPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3"
# The pre-tokenization regex used by byte-level tokenizers.
PRE_TOKEN_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# Fall back from tiktoken to the original tokenizer for longer inputs, and for characters that
# regex engines built on different Unicode versions could classify differently.
MAX_RANKED_CHARS = 1 << 14
RECENT_CHARS = r"[^\x00-\u052f]"


class TokenEncoder:
    """Encodes texts with a ``tokenizers`` file, without adding special tokens.

    A byte-level tokenizer starts a new pre-token at the last whitespace before a non-whitespace
    character. Texts are split into segments there, and each segment's token ids are cached. With
    any other kind of tokenizer, texts are encoded whole.
    """

    def __init__(self, path: str):
        self.definition = Path(path).read_text(encoding="utf-8")
        tokenizer = Tokenizer.from_str(self.definition)
        config = json.loads(self.definition)
        vocabulary = tokenizer.get_vocab()
        self.id_type = np.min_scalar_type(max(vocabulary.values()))
        self.starts_word = _build_word_start_mask(config)
        self.ranks = (
            _build_merge_ranks(tokenizer, config["model"])
            if self.starts_word.any()
            else {}
        )
        added_patterns = (
            re.escape(token["content"]) for token in config.get("added_tokens") or []
        )
        self.unranked = re.compile("|".join([RECENT_CHARS, *added_patterns]))
        # A byte-level vocabulary represents each byte as one character.
        self.token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self.token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self._ids = np.empty(0, self.id_type)
        self._used = 0

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts, and the per-text offsets."""
        blocks = [
            self._encode_block(texts[rows])
            for rows in iter_chunk_slices(texts, CACHE_BLOCK_BYTES)
        ]
        ids, counts = map(np.concatenate, zip(*blocks))
        return ids, offsets_of(counts)

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _ranked(self) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "ranked",
            pat_str=PRE_TOKEN_PATTERN,
            mergeable_ranks=self.ranks,
            special_tokens={},
        )

    def _forget(self, min_capacity: int) -> None:
        self._slots = np.zeros(
            CACHE_SLOTS, [("key", "u8"), ("start", "i4"), ("size", "i4")]
        )
        self._ids, self._used = np.empty(max(CACHE_IDS, min_capacity), self.id_type), 0

    def _encode_block(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, offsets = byte_view(texts)
        if not self.starts_word.any():
            return self._tokenise(data, offsets)
        if self._used + len(data) >= len(self._ids):
            self._forget(len(data))
        is_boundary = np.zeros(len(data) + 1, bool)
        spaces = np.flatnonzero((data[:-1] == ord(" ")) | (data[:-1] == ord("\n")))
        is_boundary[spaces] = self.starts_word[data[spaces + 1]]
        is_boundary[offsets[1:] - 1] = False
        is_boundary[offsets] = True
        bounds = np.flatnonzero(is_boundary)
        keys = hash_spans(data, bounds[:-1], np.diff(bounds))
        slots = (keys & np.uint64(CACHE_SLOTS - 1)).view(np.int64)
        cached = self._slots.take(slots)
        misses = np.flatnonzero(cached["key"] != keys)
        _, first_indices, inverse = np.unique(
            keys[misses], return_index=True, return_inverse=True
        )
        new = misses[first_indices]
        is_text_start = np.isin(new, bounds.searchsorted(offsets))
        entries = self._remember(
            data, bounds[new], bounds[new + 1] - bounds[new], is_text_start
        )
        entries["key"] = keys[new]
        self._slots[slots[new]], cached[misses] = entries, entries[inverse]
        sizes = cached["size"].astype(np.int64)
        counts = np.diff(offsets_of(sizes)[bounds.searchsorted(offsets)])
        return self._ids.take(concat_ranges(cached["start"], sizes)), counts

    def _remember(
        self,
        data: np.ndarray,
        starts: np.ndarray,
        sizes: np.ndarray,
        is_text_start: np.ndarray,
    ) -> np.ndarray:
        """Tokenize new segments and cache their token ids.

        A segment that starts at a whitespace boundary can follow any other in a tokenizer call.
        """
        segment_bytes = data[concat_ranges(starts, sizes)]
        bounds = offsets_of(sizes)
        is_batch_start = is_text_start | (np.arange(len(sizes)) % PARTS_PER_CALL == 0)
        ids, _ = self._tokenise(segment_bytes, bounds[np.append(is_batch_start, True)])
        id_offsets = offsets_of(self.token_bytes[ids]).searchsorted(bounds)
        entries = np.zeros(len(sizes), self._slots.dtype)
        entries["start"], entries["size"] = self._used + id_offsets[:-1], np.diff(
            id_offsets
        )
        self._ids[self._used : self._used + len(ids)] = ids
        self._used += len(ids)
        return entries

    def _tokenise(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        texts = [
            str(data[start:stop], "utf-8") for start, stop in pairwise(offsets.tolist())
        ]
        id_lists = list(map(self._ids_of, texts))
        counts = np.fromiter(map(len, id_lists), np.int64)
        return np.fromiter(chain.from_iterable(id_lists), self.id_type), counts

    def _ids_of(self, text: str) -> list[int]:
        if (
            self.ranks
            and len(text) <= MAX_RANKED_CHARS
            and not self.unranked.search(text)
        ):
            return self._ranked.encode_ordinary(text)
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
            0
        ].ids


def _build_merge_ranks(tokenizer: Tokenizer, model: dict) -> dict[bytes, int]:
    """Convert the vocabulary to BPE merge ranks for ``tiktoken``, which merges five times as fast.

    Merging by rank gives the same ids if the merges are ordered by token id and every token
    encodes to itself. Otherwise, return an empty dict.
    """
    if model.get("type") != "BPE" or model.get("dropout") or model.get("ignore_merges"):
        return {}
    # Printable Latin-1 bytes map to themselves; the rest map to code points from 256 upwards.
    printable = [
        byte for byte in range(256) if chr(byte).isprintable() and byte != ord(" ")
    ]
    byte_decoder = dict(enumerate(sorted(set(range(256)) - set(printable)), 256))
    merged = ["".join(pair).replace(" ", "") for pair in model["merges"]]
    tokens = [*map(chr, [*printable, *byte_decoder]), *merged]
    vocab = model["vocab"]
    round_trips = all(
        [part.value for part in tokenizer.model.tokenize(t)] == [t] for t in tokens
    )
    if not round_trips or any(
        vocab[first] >= vocab[second] for first, second in pairwise(merged)
    ):
        return {}
    return {
        token.translate(byte_decoder).encode("latin-1"): vocab[token]
        for token in tokens
    }


def _build_word_start_mask(config: dict) -> np.ndarray:
    """Return a mask of the byte values for which text can be split at the preceding whitespace."""
    pre_tokenizer = config.get("pre_tokenizer") or {}
    added_tokens = config.get("added_tokens") or []
    is_plain_byte_level = (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not config.get("normalizer")
        and not any(t["lstrip"] or t["rstrip"] for t in added_tokens)
        and all(re.fullmatch("[!-~]+", token["content"]) for token in added_tokens)
    )
    mask = (np.arange(256) > ord(" ")) & bool(is_plain_byte_level)
    mask[
        [*SPACE_LEAD_BYTES, *(token["content"].encode()[0] for token in added_tokens)]
    ] = False
    return mask
