"""SentencePiece models run by the tokenizers library.

The model file is read as the protobuf it is, and its parts are rebuilt one by one: the
normaliser, the marker that stands for a blank, the pieces with their scores (unigram models)
or the merges that follow from them (BPE models), and the fallback to single bytes.
Batches are then encoded by the library's threads: whole texts, or the words not met before where
a model encodes each word alone.  Ids are turned back into text by their pieces' bytes.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2
from tokenizers import Regex, Tokenizer, decoders, models, normalizers, pre_tokenizers

from dockyard.llm.word_ids import IdMemory
from dockyard.llm.words import Texts, mix, span_hashes, text_slices

MARK = "▁"
NORMAL, UNKNOWN, USER_DEFINED = 1, 2, 4
UNIGRAM, BPE = 1, 2


def read_model(path: str) -> sentencepiece_model_pb2.ModelProto:
    model = sentencepiece_model_pb2.ModelProto()
    with open(path, "rb") as file:
        model.ParseFromString(file.read())
    return model


def merges(pieces: dict[str, float]) -> list[tuple[str, str]]:
    """Every way to join two pieces into a third, best score of the third first."""
    found = [
        (-score, piece, piece[:k], piece[k:])
        for piece, score in pieces.items()
        for k in range(1, len(piece))
        if piece[:k] in pieces and piece[k:] in pieces
    ]
    return [(a, b) for _, _, a, b in sorted(found)]


def rebuild(path: str) -> Tokenizer:
    """A tokenizers Tokenizer that gives the ids of the SentencePiece model at ``path``."""
    proto = read_model(path)
    spec, training = proto.normalizer_spec, proto.trainer_spec
    names = [p.piece for p in proto.pieces]
    unknown = next(i for i, p in enumerate(proto.pieces) if p.type == UNKNOWN)
    usable = {p.piece: p.score for p in proto.pieces if p.type in (NORMAL, USER_DEFINED)}
    if training.model_type == UNIGRAM:
        model = models.Unigram([(p.piece, p.score) for p in proto.pieces], unknown, byte_fallback=training.byte_fallback)
    elif training.model_type == BPE:
        model = models.BPE(
            {name: i for i, name in enumerate(names)}, merges(usable),
            unk_token=names[unknown], fuse_unk=True, byte_fallback=training.byte_fallback,
        )
    else:
        raise ValueError("only unigram and BPE models are known")
    tokenizer = Tokenizer(model)
    steps = []
    if spec.precompiled_charsmap:
        steps.append(normalizers.Precompiled(spec.precompiled_charsmap))
    if spec.remove_extra_whitespaces:
        steps += [normalizers.Strip(), normalizers.Replace(Regex(" {2,}"), " ")]
    if spec.add_dummy_prefix:
        steps.append(normalizers.Prepend(" "))
    steps.append(normalizers.Replace(" ", MARK))
    tokenizer.normalizer = normalizers.Sequence(steps)
    if not any(MARK in name.lstrip(MARK) for name in usable):
        # No piece goes on behind a word, so words can be encoded, and remembered, one by one.
        tokenizer.pre_tokenizer = pre_tokenizers.Split(Regex(f"{MARK}*[^{MARK}]+|{MARK}+"), "isolated")
    ends = [decoders.Strip(" ", 1, 0)] if spec.add_dummy_prefix else []
    tokenizer.decoder = decoders.Sequence([decoders.Replace(MARK, " "), decoders.ByteFallback(), decoders.Fuse(), *ends])
    return tokenizer


class Codec:
    """Encodes and decodes slices of texts; each distinct word (with the blanks before it) is encoded once."""

    def __init__(self, path: str):
        self.tokenizer = rebuild(path)
        spec = read_model(path).normalizer_spec
        self.prefixed = spec.add_dummy_prefix
        self.by_word = (
            self.tokenizer.pre_tokenizer is not None and spec.add_dummy_prefix
            and not spec.remove_extra_whitespaces and not spec.precompiled_charsmap
        )
        self.original = SentencePieceProcessor(model_file=path)
        self.memory = IdMemory()
        names = [self.tokenizer.id_to_token(i) for i in range(self.tokenizer.get_vocab_size())]
        single = re.compile("<0x([0-9A-F]{2})>")
        self.pieces = [
            bytes([int(m[1], 16)]) if (m := single.fullmatch(name)) else name.replace(MARK, " ").encode() for name in names
        ]
        self.piece_bytes = np.frombuffer(b"".join(self.pieces), np.uint8)
        self.piece_cuts = np.cumsum([0, *map(len, self.pieces)])

    def encode(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """(ids of all texts back to back, offsets)."""
        if not self.by_word:
            strings = texts.strings()
            found = [e.ids for e in self.tokenizer.encode_batch_fast(strings, add_special_tokens=False)]
            found = self._verified(found, self.original.encode(strings, num_threads=1))
            return np.array([i for ids in found for i in ids], np.uint32), np.cumsum([0, *map(len, found)])
        buf = texts.buf
        cut = np.zeros(len(buf), bool)
        cut[1:] = (buf[1:] == 32) & (buf[:-1] != 32)
        starts = texts.offsets[:-1][np.diff(texts.offsets) > 0]
        cut[starts] = True
        at = np.flatnonzero(cut)
        if not len(at):
            return np.zeros(0, np.uint32), np.zeros(len(texts.offsets), np.int64)
        end, first = np.append(at[1:], len(buf)), np.isin(at, starts, assume_unique=True)

        def learn(where: np.ndarray) -> list[np.ndarray]:
            data = buf.tobytes()
            # The model puts a blank before a text, so its first word is like any other behind a blank.
            units = [" " * f + data[a:b].decode() for f, a, b in zip(
                first[where].tolist(), at[where].tolist(), end[where].tolist(), strict=True
            )]
            return self._learn(units)

        hashes = span_hashes(buf, at, end)
        hashes[first] = mix(hashes[first])
        entry = self.memory.entries(hashes, learn)
        return self.memory.ids(entry), self.memory.before(entry)[np.searchsorted(at, texts.offsets)]

    @staticmethod
    def _verified(found: list[list[int]], expected: list[list[int]]) -> list[list[int]]:
        """``found`` where it is what the original library gives, and its ids elsewhere.

        Two ways to split a text can have equal scores, of which each library takes its own.
        """
        return [ids if ids == right else right for ids, right in zip(found, expected, strict=True)]

    def _learn(self, units: list[str]) -> list[np.ndarray]:
        """Ids of the units, checked against the original library."""
        # The tokenizer puts the first blank back, but not before an empty text.
        found = [e.ids for e in self.tokenizer.encode_batch_fast([unit[1:] for unit in units], add_special_tokens=False)]
        found = [[self.tokenizer.token_to_id(MARK)] if unit == " " else ids for unit, ids in zip(units, found, strict=True)]
        expected = self.original.encode([unit[1:] or unit for unit in units], num_threads=1)  # it puts the first blank back
        for i, unit in enumerate(units):
            if unit == " ":
                expected[i] = [self.original.piece_to_id(MARK)]
        return [np.array(ids, np.uint32) for ids in self._verified(found, expected)]

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> list[str]:
        """The texts of id lists given back to back."""
        size = np.diff(self.piece_cuts)[ids]
        total = np.append(0, np.cumsum(size))
        data = self.piece_bytes[np.repeat(self.piece_cuts[ids] - total[:-1], size) + np.arange(total[-1])].tobytes()
        out = []
        for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True):
            try:
                text = data[total[a] : total[b]].decode()
                out.append(text[1:] if self.prefixed and text[:1] == " " else text)
            except UnicodeDecodeError:  # single bytes that make no character: the library's rules for them
                out.append(self.tokenizer.decode(ids[a:b].tolist()))
        return out


@lru_cache(maxsize=1)
def codec(path: str) -> Codec:
    """One per Python worker, kept over its tasks."""
    return Codec(path)


def encode_texts(docs: DataFrame, model: str) -> DataFrame:
    """(doc_id, n_ids, ids, decoded_equal) of every row of ``docs``.

    ``model`` is the path of a SentencePiece model on every machine.  decoded_equal tells whether
    the ids decode to the very text; only texts holding the blank marker itself don't.  A null
    text counts as empty and has no ids; repeated rows are each encoded.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = codec(model)
        for batch in batches:
            for at, end, texts in text_slices(batch.column("text")):
                ids, cuts = own.encode(texts)
                same = [a == b for a, b in zip(own.decode(ids, cuts), texts.strings(), strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(at, end - at), pa.array(np.diff(cuts)),
                     pa.ListArray.from_arrays(cuts.astype(np.int32), ids.astype(np.int32)), pa.array(same)],
                    ["doc_id", "n_ids", "ids", "decoded_equal"],
                )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, n_ids long, ids array<int>, decoded_equal boolean")


def decode_ids(rows: DataFrame, model: str) -> DataFrame:
    """(doc_id, text) of rows with doc_id and ids; null ids give a null text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = codec(model)
        for batch in batches:
            lists = batch.column("ids")
            ids = lists.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
            sizes = [len(x) if x.is_valid else 0 for x in lists]
            texts = own.decode(ids, np.cumsum([0, *sizes]))
            texts = [t if x.is_valid else None for t, x in zip(texts, lists, strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(texts, pa.string())], ["doc_id", "text"])

    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.select("doc_id", "ids").mapInArrow(run, f"doc_id {kind}, text string")
