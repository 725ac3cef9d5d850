"""SentencePiece models on the tokenizers library: encode whole texts and decode them again.

The model file is parsed once per task and rebuilt piece by piece: its
normaliser, the ``▁`` that stands for a space, the scores of its pieces
(unigram models) or their merge order (pair-merging models), and single bytes
for characters it has no piece for.  Batches are encoded on all threads that
the task may use.
"""

import itertools
import os
import re
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from sentencepiece import SentencePieceProcessor
from sentencepiece import sentencepiece_model_pb2 as proto
from tokenizers import Tokenizer, models, normalizers

from adkpi.llm.batches import add_columns, texts_of
from adkpi.llm.words import column_slices

MODEL_FILE = "piece_bpe_32k.model"
SPACE = "▁"
SLICE_BYTES = 1_000_000
#: Texts on which every task compares its tokenizer with the original library before it starts.
PROBES = (
    "", " ", "a", "  two  spaces ", "line\nbreak\ttab", "Ünïcödé 中文 😀 ​", "<s> </s> <unk> <0x41>", "▁ mark",
    "3.14159 2,000,000", "aaaaaaaaaaaaaaaaaaaaaaaa", "internationalization's re-entrancy (e.g.) isn't...",
)
FIELDS = [
    T.StructField("token_ids", T.ArrayType(T.IntegerType())),
    T.StructField("round_trip", T.BooleanType()),
]


def _merges(pieces: Sequence, known: dict[str, int]) -> list[tuple[str, str]]:
    """Pairs of pieces that join into a piece, best score first."""
    found = []
    for p in pieces:
        if p.type in (p.NORMAL, p.UNUSED):
            splits = [(p.piece[:i], p.piece[i:]) for i in range(1, len(p.piece))]
            own = sorted((known[a], known[b], a, b) for a, b in splits if a in known and b in known)
            found += [(-p.score, n, a, b) for n, (_, _, a, b) in enumerate(own)]
    return [(a, b) for _, _, a, b in sorted(found, key=lambda x: x[:2])]


def rebuild_core(spec: proto.ModelProto) -> models.Model:
    """The piece model alone: it turns one normalised chunk into piece ids."""
    trainer = spec.trainer_spec
    if trainer.model_type == trainer.UNIGRAM:
        return models.Unigram([(p.piece, p.score) for p in spec.pieces], trainer.unk_id, trainer.byte_fallback)
    if trainer.model_type == trainer.BPE:
        plain = {p.piece: i for i, p in enumerate(spec.pieces) if p.type in (p.NORMAL, p.UNUSED)}
        return models.BPE(
            {p.piece: i for i, p in enumerate(spec.pieces)}, _merges(spec.pieces, plain), cache_capacity=0,
            unk_token=trainer.unk_piece, fuse_unk=True, byte_fallback=trainer.byte_fallback,
        )
    raise ValueError(f"unsupported SentencePiece model type {trainer.model_type}")


class PieceCodec:
    """Encodes and decodes batches of texts with one SentencePiece model.

    No piece reaches over the start of a run of spaces, so a text's tokens are
    those of its chunks (spaces and the characters after them).  Chunks repeat
    a lot: each distinct one is encoded once and the texts are put together
    from the results.  Symbols that a pair-merging model defines are taken out
    first, the longest one at each place: they are neither normalised nor
    merged with what surrounds them.
    """

    KNOWN_CHUNKS = 150_000
    CALL_CHUNKS = 1_000

    def __init__(self, model: bytes):
        spec = proto.ModelProto()
        spec.ParseFromString(model)
        norm = spec.normalizer_spec
        self.charsmap = normalizers.Precompiled(norm.precompiled_charsmap) if norm.precompiled_charsmap else None
        self.squeeze, self.prefixed = norm.remove_extra_whitespaces, norm.add_dummy_prefix
        self.encoder = Tokenizer(rebuild_core(spec))
        merging = spec.trainer_spec.model_type == spec.trainer_spec.BPE
        self.symbols = {p.piece: i for i, p in enumerate(spec.pieces) if merging and p.type == p.USER_DEFINED}
        longest_first = sorted(self.symbols, key=len, reverse=True)
        self.symbol = re.compile(f"({'|'.join(map(re.escape, longest_first))})") if self.symbols else None
        splits = not any(SPACE in p.piece.lstrip(SPACE) for p in spec.pieces if p.piece not in self.symbols)
        self.chunks = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+" if splits else "(?s).+")
        pieces = [bytes([int(p.piece[3:5], 16)]) if p.type == p.BYTE else self._plain(p, spec) for p in spec.pieces]
        self.piece_bytes = np.frombuffer(b"".join(pieces), np.uint8)
        self.piece_length = np.array([len(p) for p in pieces])
        self.piece_start = np.cumsum(self.piece_length) - self.piece_length
        self._forget()

    def normalize(self, text: str) -> str:
        if self.charsmap:
            parts = self.symbol.split(text) if self.symbol else [text]
            text = "".join(part if i % 2 else self.charsmap.normalize_str(part) for i, part in enumerate(parts))
        if self.squeeze:
            text = re.sub(" {2,}", " ", text.strip(" "))
        return (" " + text if self.prefixed and text else text).replace(" ", SPACE)

    @staticmethod
    def _plain(piece, spec) -> bytes:
        if piece.type == piece.CONTROL:
            return b""
        return (spec.trainer_spec.unk_surface if piece.type == piece.UNKNOWN else piece.piece.replace(SPACE, " ")).encode()

    def _forget(self) -> None:
        self.known = {symbol: n for n, symbol in enumerate(self.symbols)}
        self.tokens, self.lengths = np.array([*self.symbols.values()], np.int32), np.ones(len(self.symbols), np.int64)

    def _split(self, text: str) -> list[str]:
        """The chunks and symbols of a normalised text."""
        if not self.symbol:
            return self.chunks.findall(text)
        parts = enumerate(self.symbol.split(text))
        return [chunk for i, part in parts for chunk in ([part] if i % 2 else self.chunks.findall(part))]

    def encode(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """(token ids of all texts, number of ids before each text and in all)."""
        split = [self._split(self.normalize(t)) for t in texts]
        if len(self.known) > self.KNOWN_CHUNKS:
            self._forget()
        fresh = list(set().union(*split) - self.known.keys())
        if fresh:
            self.known |= {chunk: len(self.known) + i for i, chunk in enumerate(fresh)}
            calls = [fresh[i : i + self.CALL_CHUNKS] for i in range(0, len(fresh), self.CALL_CHUNKS)]
            made = self.encoder.encode_batch(calls, is_pretokenized=True, add_special_tokens=False)
            lengths = [np.bincount(e.word_ids, minlength=len(c)) for e, c in zip(made, calls)]
            self.lengths = np.concatenate([self.lengths, *lengths])
            self.tokens = np.concatenate([self.tokens, *(np.array(e.ids, np.int32) for e in made)])
        n_chunks = np.array([0, *map(len, split)]).cumsum()
        chunk = np.fromiter(map(self.known.__getitem__, itertools.chain.from_iterable(split)), np.int64, n_chunks[-1])
        ids, ends = gather(self.tokens, np.cumsum(self.lengths) - self.lengths, self.lengths, chunk)
        return ids, ends[n_chunks]

    def decode(self, ids: np.ndarray, first: np.ndarray) -> list[str]:
        """The texts of consecutive runs of token ids; bytes that form no character become U+FFFD."""
        data, ends = gather(self.piece_bytes, self.piece_start, self.piece_length, ids)
        at, data = ends[first], data.tobytes()
        texts = [data[a:b].decode("utf-8", "replace") for a, b in zip(at[:-1], at[1:])]
        return [t.removeprefix(" ") for t in texts] if self.prefixed else texts

    def verify(self, model: bytes, texts: Sequence[str] = PROBES) -> None:
        """Raises unless ids and texts equal those of the SentencePiece library itself."""
        original = SentencePieceProcessor(model_proto=model)
        texts = [*texts, *(f"a{s}b {s}{s} c" for s in self.symbols)]
        ids, first = self.encode(texts)
        own = [ids[a:b].tolist() for a, b in zip(first[:-1], first[1:])]
        wanted = original.encode(list(texts))
        if own != wanted or self.decode(ids, first) != original.decode(wanted):
            raise ValueError("the rebuilt tokenizer differs from the SentencePiece library")


def gather(values: np.ndarray, start: np.ndarray, length: np.ndarray, which: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Slices values[start[i]:start[i] + length[i]] for each i of ``which`` in a row, and where each ends, from 0."""
    n = length[which]
    ends = np.concatenate([[0], np.cumsum(n)])
    return values[np.repeat(start[which] - ends[:-1], n) + np.arange(ends[-1])], ends


def read_model(folder: str | None = None, name: str = MODEL_FILE) -> bytes:
    """A model file of a tokenizer folder, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


def encode_texts(df: DataFrame, model: bytes, text: str = "text", keep: Sequence[str] | None = None) -> DataFrame:
    """``df`` with the token ids of each whole text, and whether decoding them gives the text back.

    A null text has null ids and a null ``round_trip``; an empty one has no
    ids.  The model must be small enough to reach every task (a few MB).  An
    existing column with one of these names is replaced.
    """
    shared = df.sparkSession.sparkContext.broadcast(model)

    def prepare():
        codec = PieceCodec(shared.value)
        codec.verify(shared.value)

        def compute(column: pa.Array) -> list[pa.Array]:
            null = column.is_null().to_numpy(zero_copy_only=False)
            ids, ends, same = [np.zeros(0, np.int32)], [np.zeros(1, np.int64)], []
            for texts in map(texts_of, column_slices(column, SLICE_BYTES)):
                found, first = codec.encode(texts)
                ids.append(found)
                ends.append(first[1:] + ends[-1][-1])
                same += [a == b for a, b in zip(codec.decode(found, first), texts)]
            offsets = pa.array(np.concatenate(ends), pa.int32(), mask=np.append(null, False))
            return [pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(ids))), pa.array(same, pa.bool_(), mask=null)]

        return compute

    return add_columns(df, prepare, FIELDS, [text], keep)


def decode_tokens(
    df: DataFrame, model: bytes, tokens: str = "token_ids", text: str = "text", keep: Sequence[str] | None = None
) -> DataFrame:
    """``df`` with column ``text`` decoded from its token ids; null ids give a null text.

    Null ids within a list are skipped; an id that the model lacks is an error.
    """
    shared = df.sparkSession.sparkContext.broadcast(model)

    def prepare():
        codec = PieceCodec(shared.value)

        def compute(column: pa.Array) -> list[pa.Array]:
            rows = [None if r is None else [x for x in r if x is not None] for r in column.to_pylist()]
            first = np.array([0, *(len(r or ()) for r in rows)]).cumsum()
            ids = np.fromiter(itertools.chain.from_iterable(r or () for r in rows), np.int64, first[-1])
            return [pa.array([None if r is None else t for r, t in zip(rows, codec.decode(ids, first))], pa.string())]

        return compute

    return add_columns(df, prepare, [T.StructField(text, T.StringType())], [tokens], keep)
