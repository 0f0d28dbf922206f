"""Token files, packing, SentencePiece, sharding, search and chat formatting on small made-up rows."""

from __future__ import annotations

import io
import os
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece as original
import zstandard
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cirrus.llm import chat, packing, sentencepiece, sharding, token_files, tokens, topk

FOLDER = os.environ["TOKENIZER_DIR"]
TEXTS = [None, "", "Hello, world. 12.5 don't", "İstanbul ΑΣ. é é. <|endoftext|>", "a\x1cb \x85 c", "x_y,, z.!", "Größe à 你好 🎉 ", "word " * 9000, "word " * 9000]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i * 3, t) for i, t in enumerate(TEXTS)], "doc long, text string")


def _ids(text: str | None, end: int) -> list[int]:
    tokenizer = Tokenizer.from_file(os.path.join(FOLDER, "word_bpe_49k.json"))
    return tokenizer.encode(text or "", add_special_tokens=False).ids + [end]


def test_token_files_come_back_exactly(spark, docs, tmp_path):
    index = token_files.write_token_files(docs, str(tmp_path), tokens.shared_tokenizer(spark))
    rows = token_files.read_token_files(index, str(tmp_path)).orderBy("doc").collect()
    start = 0
    for row, (i, text) in zip(rows, enumerate(TEXTS), strict=True):
        ids = _ids(text, 1)
        assert (row.doc, row.start, np.frombuffer(row.ids, "<u4").tolist()) == (3 * i, start, ids)
        start += len(ids)
    assert [r.doc for r in token_files.read_token_files(index, str(tmp_path), {6}).collect()] == [6]


def test_damaged_frames_are_refused_and_others_still_read():
    out = io.BytesIO()
    writer = token_files.TokenFileWriter(out)
    for key in range(3):
        writer.add(key, np.full(70_000, key, "<u4").tobytes())
    writer.close()
    data = bytearray(out.getvalue())
    assert len(zstandard.ZstdDecompressor().decompressobj().decompress(bytes(data))) == 280_000  # any tool reads a frame
    data[writer.frames[0][0] - 1] ^= 1  # corrupted on purpose
    assert [k for k, _, _ in token_files.read_token_file(pa.BufferReader(bytes(data)), {1, 2})] == [1, 2]
    with pytest.raises((ValueError, zstandard.ZstdError)):
        list(token_files.read_token_file(pa.BufferReader(bytes(data)), {0}))


def test_packing_keeps_every_id_and_fills_sequences(spark, docs):
    pieces = packing.pack_along_curve(docs, tokens.shared_tokenizer(spark), length=512)
    by_doc, by_sequence = defaultdict(dict), defaultdict(dict)
    for row in pieces.collect():
        by_doc[row.doc][row.start] = row.ids
        by_sequence[row.sequence_id][row.offset] = row.length
    for i, text in enumerate(TEXTS):
        assert np.frombuffer(b"".join(ids for _, ids in sorted(by_doc[3 * i].items())), "<u4").tolist() == _ids(text, 2)
    sizes = [sum(by_sequence[s].values()) for s in range(len(by_sequence))]
    assert set(sizes[:-1]) == {512} and sizes[-1] <= 512
    whole = packing.assemble_sequences(pieces, 512).collect()
    assert len(whole) == len(sizes) and {len(r.ids) for r in whole} == {512}


def test_packed_documents_become_whole_sequences(spark, docs):
    pieces = packing.pack(docs.withColumnRenamed("doc", "doc_id"))
    sequences = sorted(packing.assemble_sequences(pieces, pad=-1).collect())
    found = [i for row in sequences for i in row.ids if i >= 0]
    assert {len(row.ids) for row in sequences} == {packing.SEQUENCE_LENGTH}
    assert sorted(found) == sorted(i for text in TEXTS for i in _ids(text, packing.END_OF_TEXT))


def test_hilbert_neighbours_touch():
    side = np.arange(8)
    cube = np.stack(np.meshgrid(side, side, side), axis=-1).reshape(-1, 3)
    keys = packing.hilbert_keys(cube, 3)
    assert sorted(keys) == list(range(512))
    assert (np.abs(np.diff(cube[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_sentencepiece_ids_and_texts_are_the_same(spark, docs):
    path = os.path.join(FOLDER, "piece_bpe_32k.model")
    processor = original.SentencePieceProcessor(model_file=path)
    with open(path, "rb") as file:
        rows = sentencepiece.encode_pieces(docs.unionByName(spark.createDataFrame([(100, " a  b ")], docs.schema)), file.read()).collect()
    texts = {3 * i: t for i, t in enumerate(TEXTS)} | {100: " a  b "}
    assert len(rows) == len(texts)
    for row in rows:
        assert np.frombuffer(row.ids, "<u4").tolist() == processor.encode(texts[row.doc] or "") and row.same_ids and row.same_text


def test_stored_ids_become_texts_again(spark, docs):
    with open(os.path.join(FOLDER, "piece_bpe_32k.model"), "rb") as file:
        model = file.read()
    more = spark.createDataFrame([(100, " a  b  "), (101, " ")], docs.schema)
    texts = {3 * i: t or "" for i, t in enumerate(TEXTS)} | {100: " a  b  ", 101: " "}
    encoded = sentencepiece.encode_pieces(docs.unionByName(more), model).select("doc", "ids")
    assert {r.doc: r.text for r in sentencepiece.decode_pieces(encoded, model).collect()} == texts


def test_ids_come_from_the_rebuilt_pipeline():
    with open(os.path.join(FOLDER, "piece_bpe_32k.model"), "rb") as file:
        encoder = sentencepiece.PieceEncoder(file.read())

    class Other:  # stands for a library that disagrees
        def encode(self, words, num_threads):
            return [[5] for _ in words]

    expected = encoder.tokenizer.encode("two words ", add_special_tokens=False).ids
    encoder.reference = Other()
    ids, same_ids = encoder.encode(["two words "])[0][:2]
    assert np.frombuffer(ids, "<u4").tolist() == expected and not same_ids


def test_shards_are_even_and_slots_gapless(spark):
    rows = spark.range(3000).select(F.col("id").alias("doc"), F.xxhash64(F.when(F.col("id") > 1000, F.col("id"))).alias("hash"),
                                    (F.col("id") % 50 + 1).alias("size"), F.lit("x").alias("range_name"))  # a third are copies
    placed = sharding.shard_by_bytes(rows).collect()
    slots, sizes = defaultdict(list), defaultdict(int)
    for row in placed:
        slots[row.shard].append(row.slot)
        sizes[row.shard] += row.size
    assert len(placed) == 3000 and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert len(sizes) == 8 and max(sizes.values()) - min(sizes.values()) <= 150
    assert sharding.shard_by_bytes(rows.limit(0)).count() == 0


def test_top_k_equals_brute_force_with_ties(spark):
    rng = np.random.default_rng(1)
    vectors = rng.integers(-3, 4, (400, 5)) / 8
    vectors[50:250] = vectors[50]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(900, None), (901, [1.0, None, 0.0, 0.0, 0.0]), (902, [float("nan")] * 5)]
    table = topk.usable_vectors(spark.createDataFrame(rows, "id long, v array<double>"), "id", "v")
    found = {(r.query_id, r["rank"]): (r.vec_id, r.score) for r in topk.top_k(table, table.where("id % 100 = 0")).collect()}
    whole = np.floor(vectors * 1024).astype(int)
    for query in range(0, 400, 100):
        scores = whole @ whole[query]
        best = [i for i in np.lexsort((np.arange(400), -scores)) if i != query][:10]
        assert [found[query, rank + 1] for rank in range(10)] == [(i, scores[i]) for i in best]
    assert len(found) == 40 and topk.top_k(table.limit(0), table.limit(0)).count() == 0


def test_hidden_roles_are_recovered_in_one_path_over_chunks(spark):
    rows = []
    for conversation in range(6):
        for turn in range(700):  # longer than two chunks
            asks = turn % 2 == 0
            rows.append((str(conversation), turn, ("user" if asks else "assistant") if conversation < 4 or turn == 0 else None,
                         "Why is that?" if asks else "Because of this.\n" * 9))
    found = chat.recover_roles(spark.createDataFrame(rows, "id string, turn long, role string, text string")).collect()
    assert len(found) == len(rows) and all(r.role == ("user" if r.turn % 2 == 0 else "assistant") for r in found)


def test_speaker_lines_split_a_message(spark):
    rows = [("x", 0, None, "Human: hi\nBot: hello\nthere"), ("x", None, "user", None), ("x", 2, "ASSISTANT", "")]
    found = chat.recover_roles(spark.createDataFrame(rows, "id string, turn long, role string, text string"))
    assert {("user", "hi"), ("assistant", "hello\nthere"), ("assistant", "")} <= {(r.role, r.text) for r in found.collect()}


def test_chunks_stay_small_and_messages_without_conversation_stay_apart(spark):
    # Made-up turns: one conversation repeats a turn, other messages name no conversation.
    rows = [("x", None, "user", "Why?")] * 1500 + [(None, 0, "assistant", "Because.")] * 3
    messages = spark.createDataFrame(rows, "id string, turn long, role string, text string")
    found = chat.recover_roles(messages).groupBy("id", "role").count().collect()
    assert {tuple(r) for r in found} == {("x", "user", 1500), (None, "assistant", 3)}
    blocks = chat._blocks(messages.where("id = 'x'")).withColumn("row", F.monotonically_increasing_id())
    ordered = chat._in_order(blocks).collect()
    assert sorted(r.at for r in ordered) == list(range(1500)) and len({r.chunk for r in ordered}) == 6
