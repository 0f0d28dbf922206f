"""SentencePiece models run by the tokenizers library.

The model file is a protobuf message. Its pieces, scores and settings are read here and built
into a ``tokenizers`` pipeline: the normaliser, the marker that stands for a space, the unigram
or merge model, and bytes for characters that the vocabulary lacks. The SentencePiece library
itself serves to prove that both give the same ids.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np
import pandas as pd
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2 as protobuf
from tokenizers import AddedToken, Regex, Tokenizer, decoders, models, normalizers

from cirrus.llm.common import read_corpus_table

MARKER = "▁"  # stands for a space
MAX_WORDS = 500_000  # remembered by one Python worker, at most
WORDS = re.compile(" *[^ ]+| +")  # a word with the spaces before it


def build_tokenizer(model: bytes) -> Tokenizer:
    """A ``tokenizers`` pipeline that encodes and decodes like the SentencePiece ``model``."""
    spec = protobuf.ModelProto.FromString(model)
    pieces, kind = spec.pieces, protobuf.ModelProto.SentencePiece
    unknown = next(i for i, p in enumerate(pieces) if p.type == kind.UNKNOWN)
    fallback = spec.trainer_spec.byte_fallback
    if spec.trainer_spec.model_type == protobuf.TrainerSpec.UNIGRAM:
        core = models.Unigram([(p.piece, p.score) for p in pieces], unknown, fallback)
    elif spec.trainer_spec.model_type == protobuf.TrainerSpec.BPE:
        ids = {p.piece: i for i, p in enumerate(pieces)}
        usable = {p.piece for p in pieces if p.type in (kind.NORMAL, kind.USER_DEFINED)}
        # The file has no merges: two pieces merge if the result is a piece, best scores first.
        merges = [(-p.score, ids[p.piece[:cut]], ids[p.piece[cut:]], p.piece[:cut], p.piece[cut:])
                  for p in pieces if p.piece in usable for cut in range(1, len(p.piece))
                  if p.piece[:cut] in usable and p.piece[cut:] in usable]
        core = models.BPE(ids, [merge[3:] for merge in sorted(merges)], unk_token=pieces[unknown].piece, fuse_unk=True, byte_fallback=fallback)
    else:
        raise ValueError("only unigram and BPE models are supported")
    tokenizer = Tokenizer(core)
    rules = spec.normalizer_spec
    steps = [normalizers.Precompiled(rules.precompiled_charsmap)] if rules.precompiled_charsmap else []
    if rules.remove_extra_whitespaces:
        steps += [normalizers.Strip(), normalizers.Replace(Regex(" {2,}"), " ")]
    steps += [normalizers.Prepend(MARKER)] if rules.add_dummy_prefix else []
    tokenizer.normalizer = normalizers.Sequence([*steps, normalizers.Replace(" ", MARKER)])
    strip = [decoders.Strip(" ", 1, 0)] if rules.add_dummy_prefix else []
    tokenizer.decoder = decoders.Sequence([decoders.Replace(MARKER, " "), decoders.ByteFallback(), decoders.Fuse(), *strip])
    tokenizer.add_tokens([AddedToken(p.piece, normalized=False) for p in pieces if p.type == kind.USER_DEFINED])
    return tokenizer


class PieceEncoder:
    """Encodes texts in batches and compares every result with the SentencePiece library.

    If no piece of the vocabulary reaches over the start of a word, words are encoded on their
    own, each new one once, and the comparison then holds for all texts made of them. Other
    models encode and compare whole texts.
    """

    def __init__(self, model: bytes):
        self.tokenizer = build_tokenizer(model)
        self.reference = sentencepiece.SentencePieceProcessor(model_proto=model)
        rules = protobuf.ModelProto.FromString(model).normalizer_spec
        across, vocabulary = re.compile(f"[^{MARKER}]{MARKER}"), self.tokenizer.get_vocab()
        self.marker = vocabulary.get(MARKER)
        self.by_word = (rules.add_dummy_prefix and not rules.precompiled_charsmap and not rules.remove_extra_whitespaces
                        and self.marker is not None and not any(across.search(piece) for piece in vocabulary))
        self.known: dict[str, bytes] = {}
        self.different: set[str] = set()  # encoded otherwise than by the SentencePiece library

    def _learn(self, words: list[str]) -> None:
        """``words`` as they follow a space. The ids are those of the ``tokenizers`` pipeline; SentencePiece's are only compared."""
        ours = [encoding.ids for encoding in self.tokenizer.encode_batch(words, add_special_tokens=False)]
        theirs = self.reference.encode(words, num_threads=1)
        for word, a, b in zip(words, ours, theirs):
            self.known[word] = np.array(a, "<u4").tobytes()
            if a != b:
                self.different.add(word)

    def encode(self, texts: Sequence[str | None]) -> list[tuple[bytes, bool]]:
        """Per text its ids (little-endian unsigned 32-bit) and whether both libraries agree."""
        if len(self.known) > MAX_WORDS:
            self.known, self.different = {}, set()
        # A lone space at the end has no word to learn: it is the marker itself.
        self.known[""] = b""
        space = np.array([self.marker], "<u4").tobytes() if self.by_word else b""
        parts = [[word[1:] for word in WORDS.findall(" " + text)] if self.by_word and text else [text or ""] for text in texts]
        new = list({word for words in parts for word in words if word not in self.known})
        if new:
            self._learn(new)
        out = []
        for words in parts:
            ids = b"".join(map(self.known.__getitem__, words)) + (space if len(words) > 1 and not words[-1] else b"")
            out.append((ids, self.different.isdisjoint(words)))
        return out

    def decode(self, ids: Sequence[bytes | None]) -> list[str]:
        """The text of each sequence of ids, as ``encode`` gives them; None counts as empty."""
        return self.tokenizer.decode_batch([np.frombuffer(x or b"", "<u4").tolist() for x in ids], skip_special_tokens=False)


@lru_cache(maxsize=2)
def piece_encoder(model: bytes) -> PieceEncoder:
    """The encoder of a model, kept by a Python worker from task to task."""
    return PieceEncoder(model)


def encode_pieces(docs: DataFrame, model: bytes) -> DataFrame:
    """``doc``, ``ids``, ``same_ids`` and ``same_text`` for every row of ``docs`` (``doc``, ``text``); NULL counts as empty.

    same_ids: both libraries give these ids. same_text: decoding the row's ids gives its text.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        os.environ.setdefault("RAYON_NUM_THREADS", str(TaskContext.get().cpus()))  # threads of a batch
        encoder = piece_encoder(sent.value)
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.iloc[at:at + 500]
                texts = part["text"].tolist()
                ids, same_ids = zip(*encoder.encode(texts))
                same_text = [back == (text or "") for back, text in zip(encoder.decode(ids), texts)]
                yield pd.DataFrame({"doc": part["doc"], "ids": ids, "same_ids": same_ids, "same_text": same_text})

    return docs.select("doc", "text").mapInPandas(encode, "doc long, ids binary, same_ids boolean, same_text boolean")


def decode_pieces(encoded: DataFrame, model: bytes) -> DataFrame:
    """``doc`` and ``text`` for every row of ``encoded`` (``doc``, ``ids`` as ``encode_pieces`` gives them); NULL counts as empty."""
    sent = encoded.sparkSession.sparkContext.broadcast(model)

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        os.environ.setdefault("RAYON_NUM_THREADS", str(TaskContext.get().cpus()))  # threads of a batch
        encoder = piece_encoder(sent.value)
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.iloc[at:at + 500]
                yield pd.DataFrame({"doc": part["doc"], "text": encoder.decode(part["ids"].tolist())})

    return encoded.select("doc", "ids").mapInPandas(decode, "doc long, text string")


def encode_documents(spark: SparkSession, root: str, model: str | None = None) -> DataFrame:
    """Length and checksum of the ids of every stored document, with the proofs of encoding and decoding.

    ``model`` is a SentencePiece file; by default piece_bpe_32k.model in the folder TOKENIZER_DIR names.
    """
    with open(model or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        definition = file.read()
    docs = read_corpus_table(spark, root, "documents").select(F.col("doc_id").cast("long").alias("doc"), "text")
    return encode_pieces(docs, definition).select(
        F.col("doc").alias("doc_id"), (F.length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"),
        "same_ids", "same_text")
