"""Token ids of many whole texts at once, with the ``tokenizers`` and ``sentencepiece`` libraries.

Most words of a corpus repeat. Texts are cut where no token can span the cut, each distinct
piece is encoded once per worker, and the ids are put together with numpy. This gives the
ids of encoding each text as a whole, for BPE tokenizers whose pre-tokens are runs of letters,
of digits or of other characters with at most one space before them, and for sentencepiece BPE
models without a piece that goes on after a word's end.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from sortiekit.llm.bytetext import Block

# Distinct pieces that a tokenizer of a worker remembers; the memory is emptied when full.
REMEMBERED = 700_000

_ALNUM = np.array([chr(b).isalnum() and b < 128 for b in range(256)])
_GRAPHIC = np.array([33 <= b < 127 for b in range(256)])
_WHITE = np.array([b == 32 or 9 <= b <= 13 for b in range(256)])
_MARK = _GRAPHIC & ~_ALNUM
_WORD = re.compile("( ?)([A-Za-zÀ-ÖØ-öø-ÿ]+)")


def default_tokenizer(name: str) -> str:
    """Path of a tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@lru_cache(maxsize=2)
def corpus_tokenizer(path: str, special_as_text: bool = False, remembered: int = REMEMBERED) -> CorpusTokenizer:
    """The tokenizer at ``path``, loaded once per worker."""
    return CorpusTokenizer(path, special_as_text, remembered)


@lru_cache(maxsize=1)
def piece_tokenizer(path: str, remembered: int = REMEMBERED) -> PieceTokenizer:
    """The sentencepiece model at ``path``, loaded once per worker."""
    return PieceTokenizer(path, remembered)


class CachedEncoder:
    """Encodes blocks of texts piece by piece, each distinct piece once."""

    def __init__(self, remembered: int = REMEMBERED) -> None:
        self.known: dict[bytes, bytes] = {}
        self.remembered = remembered

    def cuts(self, block: Block) -> np.ndarray:
        """Byte offsets at which the texts may be cut, from 0 to the end of the block."""
        raise NotImplementedError

    def piece_ids(self, piece: str) -> list[int]:
        """Token ids of one piece."""
        raise NotImplementedError

    def encode(self, block: Block) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the block, and the offset of each text's first id (one more at the end)."""
        cuts = self.cuts(block)
        pieces = pa.Array.from_buffers(pa.large_binary(), len(cuts) - 1, [
            None, pa.py_buffer(cuts), pa.py_buffer(np.ascontiguousarray(block.data))]).dictionary_encode()
        codes = pieces.indices.to_numpy()
        distinct = pieces.dictionary.to_pylist()
        encoded = list(map(self.known.get, distinct))
        for k, ids in enumerate(encoded):
            if ids is None:
                encoded[k] = self._remember(distinct[k])
        flat = np.frombuffer(b"".join(encoded), np.uint32)
        lengths = np.fromiter(map(len, encoded), np.int64, len(encoded)) // 4
        begins = np.cumsum(lengths) - lengths
        n = lengths[codes]
        ends = np.zeros(len(codes) + 1, np.int64)
        np.cumsum(n, out=ends[1:])
        ids = flat[np.repeat(begins[codes] - ends[:-1], n) + np.arange(ends[-1])]
        return ids, ends[np.searchsorted(cuts, block.offsets)]

    def _remember(self, piece: bytes) -> bytes:
        if len(self.known) >= self.remembered:
            self.known.clear()
        ids = self.known[piece] = array("I", self.piece_ids(piece.decode("utf-8", "replace"))).tobytes()
        return ids


class CorpusTokenizer(CachedEncoder):
    """A tokenizer of the ``tokenizers`` library.

    As in the library, a special token written in a text is that token, or ordinary text if
    ``special_as_text`` is set.
    """

    def __init__(self, path: str, special_as_text: bool = False, remembered: int = REMEMBERED) -> None:
        super().__init__(remembered)
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = special_as_text
        self.letters = _Letters(self.tokenizer)
        self.whole = [] if special_as_text else [
            token.content.encode() for token in self.tokenizer.get_added_tokens_decoder().values()]

    def cuts(self, block: Block) -> np.ndarray:
        return _safe_cuts(block, self.whole)

    def piece_ids(self, piece: str) -> list[int]:
        word = self.letters.pre_token(piece)
        if word is None:
            return self.tokenizer.encode(piece, add_special_tokens=False).ids
        return [token.id for token in self.tokenizer.model.tokenize(word)]


class PieceTokenizer(CachedEncoder):
    """A sentencepiece model that puts a space before each text. Blocks hold the texts with it."""

    def __init__(self, path: str, remembered: int = REMEMBERED) -> None:
        super().__init__(remembered)
        self.model = SentencePieceProcessor(model_file=path)
        self.space = self.model.piece_to_id("\u2581")

    def cuts(self, block: Block) -> np.ndarray:
        # Every piece begins with the space that the model puts before it.
        cuts = _safe_cuts(block)
        inside = cuts[(cuts > 0) & (cuts < len(block.data))]
        return np.unique(np.concatenate([inside[block.data[inside] == 32], block.offsets])).astype(np.int64)

    def piece_ids(self, piece: str) -> list[int]:
        return self.model.encode(piece[1:]) if len(piece) > 1 else [self.space]


class _Letters(dict):
    """How the tokenizer rewrites single Western letters before BPE, asked of it once each.

    A word of such letters is one pre-token, and rewriting works letter by letter, so most
    words can go to the BPE model directly.
    """

    def __init__(self, tokenizer: Tokenizer) -> None:
        super().__init__()
        self.tokenizer = tokenizer
        self.space = self._rewritten(" a").removesuffix(self._rewritten("a"))

    def _rewritten(self, text: str) -> str:
        if self.tokenizer.normalizer:
            text = self.tokenizer.normalizer.normalize_str(text)
        return "".join(piece for piece, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(text))

    def __missing__(self, code: int) -> str:
        self[code] = self._rewritten(chr(code))
        return self[code]

    def pre_token(self, text: str) -> str | None:
        """The pre-token of one word of Western letters, or None for anything else."""
        match = _WORD.fullmatch(text)
        if match is None:
            return None
        return (self.space if match[1] else "") + match[2].translate(self)


def _safe_cuts(block: Block, whole: Sequence[bytes] = ()) -> np.ndarray:
    """Byte offsets at which texts can be cut without changing their tokens.

    These are the text boundaries, the start of white space after a visible character, and
    the border of a word and a punctuation mark; but an apostrophe stays with the letters after
    it. After other than ASCII characters and Latin-1 letters no cut is made, as they may be
    white space or combine with what follows. Strings in ``whole`` stay in one piece with the
    next character.
    """
    data, size = block.data, len(block.data)
    if size < 2:
        return np.unique(np.append(block.offsets, [0, size])).astype(np.int64)
    letter = np.zeros(size, bool)
    letter[1:] = (data[:-1] == 0xC3) & (data[1:] != 0x97) & (data[1:] != 0xB7)
    cut = np.zeros(size + 1, bool)
    before, after = data[:-1], data[1:]
    cut[1:size] = ((_WHITE[after] & (_GRAPHIC[before] | letter[:-1]))
                   | (_MARK[after] & (_ALNUM[before] | letter[:-1]))
                   | (_ALNUM[after] & _MARK[before] & (before != ord("'"))))
    if whole:
        content = data.tobytes()
        for string in whole:
            at = content.find(string)
            while at >= 0:
                cut[at + 1:at + len(string) + 1] = False
                at = content.find(string, at + 1)
    cut[block.offsets] = True
    cut[[0, size]] = True
    return np.flatnonzero(cut).astype(np.int64)
