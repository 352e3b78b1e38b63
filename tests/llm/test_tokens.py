import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from convive.llm.packing import best_fit, pack_documents, sequences
from convive.llm.token_files import ids_at, pack_ids, read_token_files, unpack_ids, write_token_files
from convive.llm.tokens import WordEncoder, tokenizer_file

FILES = ["word_bpe_49k.json", "byte_bpe_50k.json"]
#: Made-up pieces that meet every rule by which tokenizers split texts.
PIECES = ["a", "B", "é", " ", "  ", "\n", "\t", "'s", "'", ".", "!!", "1", "½", "漢", "́", "\x1c",
          "\xa0", "_", "<|endoftext|>", "&", "ß", "word", "'re ", "İ", "Σ", "Ⅷ", "ſ", "​", "٣"]


def texts(n):
    r = random.Random(3)
    return ["".join(r.choices(PIECES, k=r.randrange(30))) for _ in range(n)] + ["", " ", "x" * 5000]


@pytest.mark.parametrize("name", FILES)
def test_words_encode_like_whole_texts(name):
    e = WordEncoder(tokenizer_file(name))
    some = texts(8000)
    for _ in range(2):  # the second time from memory
        assert e.encode(some) == e._ids(some)


def test_ids_are_addressable():
    r = np.random.default_rng(5)
    for ids in (r.integers(0, 50_000, 5000), r.integers(0, 100, 700), np.zeros(0, int),
                r.integers(0, 1 << 32, 999)):
        row = pack_ids(ids)
        assert (unpack_ids(row) == ids).all()
        places = r.integers(0, max(1, ids.size), 300)[:ids.size]
        assert (ids_at(row, places) == ids[places]).all()


def documents(spark, n=300):
    rows = [(i * 7 % n, t, "x") for i, t in enumerate(texts(n - 3))]
    rows += [(None, "no id", "x"), (n, None, "x"), (n, None, "x"), (n + 1, "one two " * 4000, "x")]
    return spark.createDataFrame(rows, "doc_id long, text string, length string")


def expected(docs, name):
    e = WordEncoder(tokenizer_file(name))
    rows = [(r.doc_id, r.text or "") for r in docs.collect()]
    return [(i, x + np.array([2], np.uint32).tobytes()) for (i, _), x
            in zip(rows, e._ids([t for _, t in rows]))]


def test_token_files_round_trip(spark, tmp_path):
    docs = documents(spark)
    write_token_files(docs, str(tmp_path / "t"), tokenizer_file(FILES[0]), row_tokens=500)
    rows = sorted(read_token_files(spark, str(tmp_path / "t")).collect(), key=lambda r: r.start)
    want = expected(docs, FILES[0])
    assert Counter((r.doc_id, np.array(r.ids, np.uint32).tobytes()) for r in rows) == Counter(want)
    assert [r.doc_id or -1 for r in rows] == sorted(r.doc_id or -1 for r in rows)
    at = 0
    for r in rows:
        assert (r.start, r.n_tokens) == (at, len(r.ids))
        assert r.ids_crc32 == zlib.crc32(np.array(r.ids, np.uint32).tobytes())
        at += r.n_tokens
    write_token_files(docs.limit(0), str(tmp_path / "none"), tokenizer_file(FILES[0]))
    assert read_token_files(spark, str(tmp_path / "none")).count() == 0


def test_packed_pieces_fill_sequences_without_gaps(spark):
    docs = documents(spark)
    pieces = pack_documents(docs, tokenizer_file(FILES[1]), tokens=64).collect()
    want = expected(docs, FILES[1])
    for i, ids in set(want):
        own = sorted((p for p in pieces if p.doc_id == i), key=lambda p: (p.piece, p.sequence_id))
        if sum(w[0] == i for w in want) == 1:
            assert b"".join(p.ids for p in own) == ids
            assert [p.length for p in own[1:]] == [64] * (len(own) - 1)
    assert sum(p.length for p in pieces) == sum(len(x) // 4 for _, x in want)
    by = defaultdict(list)
    for p in pieces:
        by[p.sequence_id].append((p.offset, p.length))
    for s in by.values():
        ends = np.cumsum([0, *(n for _, n in sorted(s))])
        assert [o for o, _ in sorted(s)] == ends[:-1].tolist() and ends[-1] <= 64
    assert len(by) <= sum(p.length for p in pieces) / 64 * 1.05 + 1
    packed = sequences(pack_documents(docs, tokenizer_file(FILES[1]), tokens=64)).collect()
    assert sorted(sum(r.lengths) * 4 for r in packed) == sorted(len(r.ids) for r in packed)
    assert pack_documents(docs.limit(0), tokenizer_file(FILES[1])).count() == 0


@pytest.mark.parametrize("by", ["norm", "dot"])
def test_every_limit_holds(by):
    r = np.random.default_rng(1)
    counts = {int(n): int(c) for n, c in zip(r.permutation(77)[:60] + 1, r.integers(1, 500, 60))}
    runs = best_fit(counts, 100, documents=4, attention=6000, by=by)
    filled, seen = defaultdict(list), Counter()
    for length, first, pieces, sequence, each, offset in runs:
        assert first == seen[length]
        seen[length] += pieces
        for k in range(pieces):
            filled[sequence + k // each].append((offset + k % each * length, length))
    assert seen == counts
    for s in filled.values():
        n = [x for _, x in sorted(s)]
        assert [o for o, _ in sorted(s)] == np.cumsum([0, *n])[:-1].tolist()
        assert sum(n) <= 100 and len(n) <= 4 and (sum(x * x for x in n) <= 6000)


def test_a_piece_beyond_the_limits_is_refused():
    with pytest.raises(ValueError):
        best_fit({90: 1}, 100, attention=6000)
