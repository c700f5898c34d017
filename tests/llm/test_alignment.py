"""Token alignment against a plain version that encodes whole texts, and the perfect hash under it."""

from collections import Counter

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tessera.llm.alignment import _byte_letters, align_tokens
from tessera.llm.perfect_hash import PerfectHash

TEXTS = ["One word", "", None, " ", "  two  spaces ", "line.\nNext\n\n x\t y \n", "<|endoftext|> <s> </s>", "a ▁ b", "ﬁ café e ́x 日本 のテ", "\x00a\x01 \xa0b  c",
         "it's don't 'll 12345 3.14 --- ...", "One word", "word " * 3000, "x" * 5000, "é\nL é\n　 y", "One word\n", "😀 😀😀 a😀\n", "a\r\nb c\r\n\r\nd"]


def plain(texts, folder):
    a = Tokenizer.from_file(str(folder / "byte_bpe_50k.json"))
    a.encode_special_tokens = True
    b = SentencePieceProcessor(model_file=str(folder / "piece_bpe_32k.model"))
    letters = _byte_letters()
    found, count = [], Counter()
    for text in texts:
        whole = (" " + (text or "")).encode()
        ids_a, ids_b = a.encode(whole.decode(), add_special_tokens=False).ids, b.encode(text or "")
        bytes_a = [bytes(letters[c] for c in a.id_to_token(i)) for i in ids_a]
        bytes_b = [bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode() for i in ids_b]
        if not text or b"".join(bytes_a) != whole or b"".join(bytes_b) != whole:
            found.append(None)
            continue
        ends_a, ends_b = (np.cumsum([len(x) for x in y]).tolist() for y in (bytes_a, bytes_b))
        links, groups, i, j = [], [], 0, 0
        for end in sorted({*ends_a} & {*ends_b}):
            to_i, to_j = ends_a.index(end, i) + 1, ends_b.index(end, j) + 1
            links.append((ids_a[to_i - 1], ids_b[to_j - 1]))
            groups.append("|".join(",".join(map(str, x)) for x in (ids_a[i:to_i], ids_b[j:to_j])))
            i, j = to_i, to_j
        count.update(links)
        found.append((len(ids_a), len(ids_b), links, ";".join(groups)))
    highest = Counter()
    for (_, y), n in count.items():
        highest[y] = max(highest[y], n)
    return [(0,) * 6 + ("",) if f is None else
            (f[0], f[1], len(f[2]), len(f[2]), sum(count[x] == highest[x[1]] for x in f[2]), sum(count[x] for x in f[2]), f[3]) for f in found]


def aligned(spark, rows, folder, schema="doc_id bigint, text string"):
    docs = spark.createDataFrame(rows, schema)
    return align_tokens(docs, str(folder / "byte_bpe_50k.json"), str(folder / "piece_bpe_32k.model"))


def test_equals_plain_version(spark, tokenizer_dir):
    got = {r[0]: tuple(r)[1:] for r in aligned(spark, list(enumerate(TEXTS)), tokenizer_dir).collect()}
    for i, expected in enumerate(plain(TEXTS, tokenizer_dir)):
        assert got[i] == expected, TEXTS[i][:50]


def test_given_texts(spark, tokenizer_dir, data_root):
    rows = [tuple(r) for r in spark.read.parquet(str(data_root / "odd" / "documents.parquet")).select("doc_id", "text").collect()]
    got = sorted((tuple(r) for r in aligned(spark, rows, tokenizer_dir).collect()), key=lambda r: r[0])
    rows.sort(key=lambda r: r[0])
    assert got == [(r[0], *x) for r, x in zip(rows, plain([r[1] for r in rows], tokenizer_dir))]


def test_odd_tables(spark, tokenizer_dir):
    assert aligned(spark, [], tokenizer_dir).count() == 0
    only_empty = aligned(spark, [(1, None), (1, ""), (None, None)], tokenizer_dir).collect()
    assert [tuple(r)[1:] for r in only_empty] == [(0,) * 6 + ("",)] * 3
    clash = aligned(spark, [(1, "a b", 5, "x"), (1, "a b", 6, None)], tokenizer_dir, "doc_id bigint, text string, n_a int, groups string").collect()
    assert [r.count_sum for r in clash] == [4, 4]


@pytest.mark.parametrize("n", [0, 1, 2, 1000, 200_000])
def test_perfect_hash(n):
    keys = np.unique(np.random.default_rng(n).integers(0, 1 << 63, n))
    table = PerfectHash(keys)
    assert np.array_equal(np.sort(table.find(keys)), np.arange(len(keys)))
    other = np.setdiff1d(np.arange(1000), keys)
    assert (table.find(other) == -1).all()
