"""Every column of the text jobs against brute force and public libraries, on a small corpus made up for the tests."""

import hashlib
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from failwatch.llm import jaccard_join, merges, queries, quality_rules

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, `from` string, `to` int, _key long"


def prose(seed: int, words: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghijklmnop", k=rng.randint(2, 8))) for _ in range(words))


def write_documents(spark, folder, texts):
    """Documents numbered from 0, with columns whose names an operator might use itself."""
    rows = [(i, t, "en", None, None if t is None else len(t), "x", i, 7) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(f"{folder}/documents.parquet")
    return str(folder)


TEXTS = [None, "", " ", "A b", "# one\n\n# one\n \n \n# one\r\n<b>|x|</b> $5 & 6%", "naïve  café\n\n x", "<|endoftext|> it's 12", "Σας İ ß \v漢字\f", "x" * 5000,
         "ab " * 900, prose(1, 2600), prose(1, 2600), prose(2, 49), prose(2, 50), "a b c a b c " * 5 + prose(3, 40), "\n".join([prose(4, 30)] * 2 + [prose(5, 30)] * 3)]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    return write_documents(spark, tmp_path_factory.mktemp("corpus"), TEXTS)


@pytest.fixture(scope="module")
def byte_ids():
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(merges.tokenizer_path("byte_bpe_50k.json"))
    return library, [library.encode(t or "", add_special_tokens=False).ids for t in TEXTS]


def found(df, *names):
    rows = {r["doc_id"]: tuple(r[n] for n in names) for r in df.collect()}
    assert sorted(rows) == list(range(len(TEXTS)))
    return [rows[i] for i in range(len(TEXTS))]


def test_pieces_hold_the_ids_of_their_documents(spark, folder, byte_ids):
    pieces = queries.packed_sequences(spark, folder).collect()
    held, used = Counter(), {}
    for r in pieces:
        ids = np.array(byte_ids[1][r.doc_id] + [1], "<u4")
        assert r.doc_tokens == len(ids) and 0 <= r.start < r.start + r.length <= len(ids)
        assert r.ids_crc32 == zlib.crc32(ids[r.start:r.start + r.length].tobytes())
        held.update((r.doc_id, k) for k in range(r.start, r.start + r.length))
        used.setdefault(r.sequence_id, []).append((r.offset, r.length))
    assert held == Counter((i, k) for i, ids in enumerate(byte_ids[1]) for k in range(len(ids) + 1))
    for parts in used.values():
        parts.sort()
        assert [o for o, _ in parts] == [sum(n for _, n in parts[:k]) for k in range(len(parts))]
        assert sum(n for _, n in parts) <= 2048


def test_token_counts_sizes_and_limits(spark, folder):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(merges.tokenizer_path("word_bpe_49k.json"))
    want = [(len((t or "").encode()), len(library.encode(t or "", add_special_tokens=False).ids)) for t in TEXTS]
    got = found(queries.document_token_counts(spark, folder), "n_bytes", "n_tokens", "over_limit")
    assert got == [(size, n, n > 2048) for size, n in want]
    assert {n > 2048 for _, n in want} == {True, False}


def test_digests_of_ids_and_decoded_texts(spark, folder, byte_ids):
    library, all_ids = byte_ids
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    want = [(len(ids), sha(",".join(map(str, ids))), sha(library.decode(ids, skip_special_tokens=False))) for ids in all_ids]
    assert found(queries.encoded_documents(spark, folder), "n_tokens", "ids_sha256", "decoded_sha256") == want


def jump(key: int, shards: int) -> int:
    """The published jump consistent hash, one key at a time."""
    shard, ahead = -1, 0
    while ahead < shards:
        shard = ahead
        key = (key * 2862933555777941757 + 1) % 2 ** 64
        ahead = int((shard + 1) * (2 ** 31 / ((key >> 33) + 1)))
    return shard


def test_shards_sizes_and_checksums(spark, folder):
    keys = [r.k % 2 ** 64 for r in spark.range(len(TEXTS)).orderBy("id").select(F.xxhash64("id").alias("k")).collect()]
    raw = [(t or "").encode() for t in TEXTS]
    got = found(queries.document_shards(spark, folder), "size", "text_crc32", "law", "shard", "grown_shard", "slot")
    assert [g[:5] for g in got] == [(len(b) + 1, zlib.crc32(b), "key", jump(k, 8), jump(k, 9)) for b, k in zip(raw, keys)]
    for shard in range(8):
        slots = sorted(g[5] for g in got if g[3] == shard)
        assert slots == list(range(len(slots)))


def test_every_quality_statistic(spark, folder):
    want = []
    for text in (t or "" for t in TEXTS):
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = Counter(zip(words, words[1:], words[2:]))
        repeated = {i + k for i in range(len(words) - 2) if windows[tuple(words[i:i + 3])] > 1 for k in range(3)}
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
        want.append((len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated), failed))
    judged = found(queries.document_quality(spark, folder), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")
    assert [j[:6] for j in judged] == want
    assert not any(j[5] and j[6] for j in judged) and any(j[6] for j in judged)


def test_one_document_of_each_class_stays(spark):
    base = prose(6, 200)
    texts = [prose(7, 80), base.replace(" ", "  ", 9), base, base.replace(base.split()[90], "changed", 1), None, "", "a b", "A  b"]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)] + [(9, None, None)], "doc_id long, text string, component_id string")
    left = jaccard_join.keep_one_per_class(docs)
    assert left.columns == docs.columns
    assert sorted(r.doc_id for r in left.collect()) == [0, 1, 4, 5, 6, 9]


def test_pipeline_from_documents_to_sequences(spark, tmp_path, byte_ids):
    """Each stage has something to remove, and nothing else goes."""
    story, shared = prose(11, 300), prose(12, 55)
    own = {5: prose(13, 300), 6: prose(14, 300), 7: prose(15, 900)}
    texts = [None, "", story, story.upper(), story.replace(story.split()[99], "changed", 1), own[5], f"{own[6]} {shared}", f"{own[7]} {shared}", "ab " * 900]
    assert [quality_rules.judge_quality(spark.createDataFrame([(0, t)], "doc_id long, text string")).first().kept for t in texts[2:]] == [True] * 6 + [False]
    pieces = corpus_pipeline.run(spark, write_documents(spark, tmp_path, texts)).collect()
    tokens = {r.doc_id: r.doc_tokens for r in pieces}
    count = lambda text: len(byte_ids[0].encode(text, add_special_tokens=False).ids) + 1
    assert tokens == {3: count(story.upper()), 5: count(own[5]), 6: count(own[6] + " "), 7: count(own[7] + " ")}
    assert Counter({i: sum(r.length for r in pieces if r.doc_id == i) for i in tokens}) == Counter(tokens)


def test_pipeline_on_an_empty_table(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_documents(spark, tmp_path, [])).collect() == []
