"""SentencePiece encoding and decoding by weighted finite-state transduction.

A model file is compiled into a transducer: its normaliser, an arc for each piece, and an
arc into byte pieces for each character that no piece covers.  Composed with a text, it is
a lattice whose path of least total weight (the tropical semiring) is the encoding.  In a
unigram model an arc weighs its piece's negative log probability.  In a BPE model arcs
weigh nothing, but two pieces may only follow each other if merging their joint text parts
it in these two; just one path then has finite weight, the one that the merges give.
"""

from __future__ import annotations

import hashlib
import os
import re
import unicodedata
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from sentencepiece import sentencepiece_model_pb2

SPACE = "▁"
#: Encoded words that a Python worker keeps, and pieces that it hands on at once.
KEPT_WORDS, PIECES_AT_ONCE = 100_000, 1 << 20
#: Pairs of a letter and a sign within pieces up to which texts are cut between all others.
_JOINTS = 20
#: What an uncovered character costs beyond the rarest piece of a unigram model.
_UNKNOWN = 10.0


class PieceTransducer:
    """A compiled model.  Small (one entry for each piece), so it is sent to every task."""

    def __init__(self, model: bytes):
        spec = sentencepiece_model_pb2.ModelProto.FromString(model)
        kind = type(spec.pieces.add())
        spec.pieces.pop()
        rules = spec.normalizer_spec
        self.model = hashlib.sha256(model).hexdigest()
        if rules.name not in ("identity", "nfkc") or spec.trainer_spec.model_type not in (1, 2):
            raise ValueError(f"no unigram or BPE model with an identity or nfkc normaliser: {rules.name}")
        self.nfkc, self.prefix, self.trims = rules.name == "nfkc", rules.add_dummy_prefix, rules.remove_extra_whitespaces
        self.merges = spec.trainer_spec.model_type == 2
        text = {kind.NORMAL, kind.USER_DEFINED}
        self.ids = {p.piece: i for i, p in enumerate(spec.pieces) if p.type in text}
        self.score = {p.piece: p.score for p in spec.pieces if p.type in text}
        self.bytes = {int(p.piece[1:-1], 16): i for i, p in enumerate(spec.pieces) if p.type == kind.BYTE}
        if self.merges:
            self.halves = {p: self._split(p) for p in self.ids if len(p) > 1}
            self.ids = {p: i for p, i in self.ids.items() if len(p) == 1 or self.halves[p]}
        self.unknown = next((i for i, p in enumerate(spec.pieces) if p.type == kind.UNKNOWN), 0)
        self.longest = max(map(len, self.ids), default=1)
        self.worst = _UNKNOWN - min(self.score.values(), default=0)
        back = {i: bytes([b]) for b, i in self.bytes.items()}
        self.output = [back[i] if i in back else p.piece.replace(SPACE, " ").encode() if p.type in text else b"" for i, p in enumerate(spec.pieces)]

    def __eq__(self, other) -> bool:
        return isinstance(other, PieceTransducer) and self.model == other.model

    def __hash__(self) -> int:
        return hash(self.model)

    def normalise(self, text: str) -> str:
        text = unicodedata.normalize("NFKC", text) if self.nfkc else text
        text = re.sub(" +", " ", text).strip(" ") if self.trims else text
        return (SPACE if self.prefix and text else "") + text.replace(" ", SPACE)

    def _split(self, piece: str) -> tuple[str, str] | None:
        """The two pieces that the last merge of a piece joins; None if merging its characters doesn't give it."""
        parts = list(piece)
        while len(parts) > 2:
            best = max(((self.score[a + b], -i) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in self.score), default=None)
            if best is None:
                return None
            i = -best[1]
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return tuple(parts)

    def _follows(self, a: str, b: str) -> bool:
        """Whether merging the text of both pieces ends in these two.

        Goes back in time, undoing the latest merge on either side of the border, and looks
        for a merge across the border that would have come before the one just undone.
        """
        score, undone, on_left = self.score, -np.inf, False
        while True:
            across = score.get(a + b)
            if across is not None and (across > undone or across == undone and not on_left):
                return False
            if len(a) == 1 == len(b):
                return True
            on_left = len(b) == 1 or len(a) > 1 and score[a] < score[b]
            undone = score[a if on_left else b]
            a, b = (self.halves[a][1], b) if on_left else (a, self.halves[b][0])

    def composer(self) -> Callable[[str], bytes]:
        """The encoder of one word, as little-endian 32-bit ids."""

        find, known = self._merge_path() if self.merges else self._lightest_path, self.ids

        def encode(word: str) -> bytes:
            ids = []
            for piece in find(word):
                if piece in known:
                    ids.append(known[piece])
                else:
                    ids += [self.bytes.get(b, self.unknown) for b in piece.encode()]
            return array("i", ids).tobytes()

        return encode

    def _lightest_path(self, word: str) -> list[str]:
        """Pieces of the path of least total weight; an uncovered character stands for itself."""
        best = [(0.0, 0)]
        for i in range(1, len(word) + 1):
            least = (best[i - 1][0] + self.worst, i - 1) if word[i - 1] not in self.ids else (np.inf, 0)
            for k in range(max(0, i - self.longest), i):
                if word[k:i] in self.ids:
                    least = min(least, (best[k][0] - self.score[word[k:i]], k))
            best.append(least)
        pieces, i = [], len(word)
        while i:
            pieces.append(word[best[i][1] : i])
            i = best[i][1]
        return pieces[::-1]

    def _merge_path(self) -> Callable[[str], list[str]]:
        """Finder of the one path of finite weight: no place is reached by two paths, so each is tried once."""
        follows, ids, longest = lru_cache(1 << 17)(self._follows), self.ids, self.longest
        trie = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
        for p in ids:
            trie.add_word(p)
        reach = trie.longest_prefix  # no piece that begins a text is longer than this

        def find(word: str) -> list[str]:
            pieces, dead, i, n, last = [], set(), 0, len(word), None
            end = reach(word[:longest])
            while i < n:
                while end > i:
                    piece = word[i:end]
                    if piece in ids and end not in dead and (last is None or follows(last, piece)):
                        break
                    end -= 1
                if end == i and word[i] not in ids and i + 1 not in dead:
                    end = i + 1
                if end > i:
                    pieces.append(word[i:end])
                    i, end = end, end + reach(word[end : end + longest])
                else:
                    dead.add(i)
                    end, i = i - 1, i - len(pieces.pop())
                last = pieces[-1] if pieces and pieces[-1] in ids else None
            return pieces

        return find

    def _parts(self) -> re.Pattern:
        """Splits a normalised text only where no piece could span the cut."""
        run = f"(?:[^\\W_]+|(?:[^\\w{SPACE}\n]+|_+)+)"
        # Letters and signs are parted, except for the few pairs of them that a piece holds.
        border = re.compile(f"(?<=[^\\W_])(?=[^\\w{SPACE}\n]|_)|(?<=[^\\w{SPACE}\n])(?=[^\\W_])|(?<=_)(?=[^\\W_])")
        pairs = sorted({p[m.start() - 1 : m.start() + 1] for p in self.score for m in border.finditer(p)})
        joint = "|".join(f"(?<={re.escape(a)})(?={re.escape(b)})" for a, b in pairs)
        fine = re.compile(f"{SPACE}*{run}" + f"(?:(?:{joint}){run})*" * bool(pairs) + f"|{SPACE}+|\n")
        if len(pairs) <= _JOINTS and all(map(fine.fullmatch, self.score)):
            return fine
        inner = any(SPACE in p.lstrip(SPACE) for p in self.ids)
        line = "" if any("\n" in p for p in self.ids) else "\n"
        return re.compile("(?s).+" if inner else f"{SPACE}+[^{SPACE}{line}]*|[^{SPACE}{line}]+" + "|\n" * bool(line))

    def encoder(self) -> Callable[[str | None], np.ndarray]:
        """The encoder of whole texts; equal parts of texts are encoded once and kept."""
        words = self._parts()
        encode, known = self.composer(), {}

        def whole(text: str | None) -> np.ndarray:
            parts = words.findall(self.normalise(text or ""))
            for word in set(parts).difference(known):
                known[word] = encode(word)
            ids = np.frombuffer(b"".join(map(known.__getitem__, parts)), "<i4")
            if len(known) > KEPT_WORDS:
                known.clear()
            return ids

        return whole

    def decode(self, ids: np.ndarray | None) -> str:
        text = b"".join([self.output[i] for i in (() if ids is None else ids.tolist())]).decode("utf-8", "replace")
        return text[1:] if self.prefix and text[:1] == " " else text


@lru_cache(2)
def _shared_encoder(transducer: PieceTransducer) -> Callable[[str | None], np.ndarray]:
    """One encoder for all tasks of a Python worker, with the words it knows."""
    return transducer.encoder()


def decoded(transducer: PieceTransducer, ids: Column) -> Column:
    """The text of piece ids; what the normaliser changed stays changed."""

    @pandas_udf("string")
    def texts(lists: pd.Series) -> pd.Series:
        return pd.Series([transducer.decode(x) for x in lists], dtype=object)

    return texts(ids)


def load(path: str | None = None) -> PieceTransducer:
    """Compile a model file, by default ``piece_bpe_32k.model`` in the folder TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return PieceTransducer(file.read())


def tokenise(docs: DataFrame, transducer: PieceTransducer) -> DataFrame:
    """(doc_id, n_pieces, piece_ids, text) for every row; ``text`` is decoded from the ids.

    Null and empty texts have no pieces and an empty text.
    """

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _shared_encoder(transducer)

        def coded(doc_ids: list, lists: list[np.ndarray]) -> pa.RecordBatch:
            sizes = np.array([len(x) for x in lists], np.int32)
            ids = pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32), np.concatenate(lists))
            texts = pa.array([transducer.decode(x) for x in lists], pa.string())
            return pa.RecordBatch.from_arrays([pa.array(doc_ids, pa.int64()), pa.array(sizes), ids, texts], ["doc_id", "n_pieces", "piece_ids", "text"])

        for batch in batches:
            doc_ids, lists, n = [], [], 0
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                doc_ids.append(doc_id.as_py())
                lists.append(encode(text.as_py()))
                n += len(lists[-1])
                if n >= PIECES_AT_ONCE:
                    yield coded(doc_ids, lists)
                    doc_ids, lists, n = [], [], 0
            if lists:
                yield coded(doc_ids, lists)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(code, "doc_id long, n_pieces int, piece_ids array<int>, text string")


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document as SentencePiece ids, and the text decoded from them."""
    return tokenise(spark.read.parquet(f"{data_dir}/documents.parquet"), load())
