"""Models with symbols of their own, and with more languages than a byte can number."""

import numpy as np
from sentencepiece import SentencePieceProcessor
from sentencepiece import sentencepiece_model_pb2 as proto

from adkpi.llm.languages import best_labels
from adkpi.llm.sentencepieces import PROBES, PieceCodec, read_model


def test_defined_symbols_are_kept_whole():
    spec = proto.ModelProto()
    spec.ParseFromString(read_model())
    known = {p.piece: p for p in spec.pieces}
    for symbol in ("<sep>", "<sep><sep>", "ing", "①"):
        (known.get(symbol) or spec.pieces.add(piece=symbol)).type = proto.ModelProto.SentencePiece.USER_DEFINED
    model = spec.SerializeToString()
    codec = PieceCodec(model)
    codec.verify(model)
    texts = [*PROBES, "a<sep>b", "<sep>", " <sep> <sep><sep><sep>", "singing in the ring", "<sep", "②①", "e<sep>́"]
    ids, first = codec.encode(texts)
    original = SentencePieceProcessor(model_proto=model)
    assert [ids[a:b].tolist() for a, b in zip(first[:-1], first[1:])] == original.encode(texts)
    assert codec.decode(ids, first) == original.decode(original.encode(texts))


def test_two_hundred_languages():
    words = np.array([199, 199, 128, 128, 128, 0, 0])
    scores = np.full((len(words), 200), -10, np.float32)
    scores[np.arange(len(words)), words] = 0
    assert best_labels(scores, np.array([0, 2, 5, 5, 7]), 3.0).tolist() == words.tolist()
