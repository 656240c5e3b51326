"""Packing of documents into sequences, against ids from the tokenizer itself."""

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from hostlens.llm.encoding import WordEncoder, parts, text_slices
from hostlens.llm.packing import Packer, Piece, packed

TOKENIZERS = {name: os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "word_bpe_49k.json")}
#: Invented texts that are hard to cut into words.
ODD = ["", " ", "\n\t ", "one", " a  b   c ", "Don't, she'll 12 345.", "x<|endoftext|>  y  z", "a\x1cb \x85c", "Í ́x ΣΑΣ",
       "naïve café 🦖🦖 ", "tab\tnew\n\nline  end\n", "_a_ b_c-d (e) f'", "中文 字。 ok"]


def _texts(seed, n):
    rng = random.Random(seed)
    words = ["".join(rng.choice("aeioukrst") for _ in range(rng.randint(1, 9))) for _ in range(400)]
    return [" ".join(rng.choice(words) + rng.choice(["", "", ",", ".", "!?"]) for _ in range(rng.choice([3, 40, 200, 1500]))) for _ in range(n)]


@pytest.mark.parametrize("name", TOKENIZERS)
def test_words_give_the_ids_of_whole_texts(name):
    tokenizer, encoder = Tokenizer.from_file(TOKENIZERS[name]), WordEncoder(TOKENIZERS[name])
    for texts in (ODD, [t for t in ODD if "<|" not in t], _texts(1, 30), ODD[4:5]):
        wanted = [np.array(e.ids, "<u4").tobytes() for e in tokenizer.encode_batch(texts, add_special_tokens=False)]
        assert encoder.encode(texts) == wanted


def test_a_long_text_is_cut_before_blanks_only():
    text = "ab  cd " * 50 + "x" * 100 + " y"
    found = list(parts(text, size=10))
    assert "".join(found) == text and len(found) > 20
    assert all(p[0] == " " for p in found[1:]) and not any(p[-1] == " " for p in found[:-1])


def test_slices_hold_every_text_once():
    import pyarrow as pa

    column = pa.array(["a" * 5, None, "b" * 50, "", "c"])
    assert [(row, len(texts)) for row, texts in text_slices(column, 6)] == [(0, 2), (2, 1), (3, 2)]
    assert list(text_slices(pa.array([], pa.string()), 6)) == []


def _level_by_definition(levels, size, length):
    """The level that leaves the lowest sum of squares, the fullest among equals."""
    best = None
    for level in range(length - size + 1):
        if level and not levels[level]:
            continue
        counts = list(levels)
        if level:
            counts[level] -= 1
        if level + size < length:
            counts[level + size] += 1
        key = (sum(int(c) ** 2 for c in counts), -level)
        best = min(best or (key, level), (key, level))
    return best[1]


def test_pieces_go_where_the_sum_of_squares_ends_lowest():
    rng, packer = random.Random(3), Packer(length=16)
    for k in range(300):
        size = rng.randint(1, 15)
        assert packer._best_level(size) == _level_by_definition(packer.levels, size, 16)
        packer.add(Piece(k, 0, b"\0\0\0\0" * size, size))


@pytest.mark.parametrize("most_open", [1024, 2])
def test_every_id_lies_in_one_piece_and_nothing_is_padded(most_open):
    rng, packer = random.Random(4), Packer(16, most_open)
    documents = {k: np.arange(rng.choice([0, 1, 9, 11, 16, 50]), dtype="<u4") + 100 * k for k in range(200)}
    done = []
    for k, ids in documents.items():
        done += packer.add(Piece(k, 0, ids.tobytes(), len(ids)))
        assert packer.levels.sum() <= most_open
    done += packer.close()
    sizes = [sum(p.size for p in sequence) for sequence in done]
    assert sum(size < 16 for size in sizes) <= 4 and all(size.bit_count() == 1 for size in sizes)
    found = defaultdict(list)
    for piece in (p for sequence in done for p in sequence):
        found[piece.doc_id].append((piece.start, piece.ids))
    assert {k: b"".join(ids for _, ids in sorted(v)) for k, v in found.items()} == {
        k: ids.tobytes() for k, ids in documents.items() if len(ids)}


def test_packed_documents_keep_their_ids(spark):
    rows = [(k, text) for k, text in enumerate([*_texts(2, 60), *ODD, None])] + [(None, "no id"), (3, "same id")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 AS ids", "2 AS offset").repartition(3)
    tokenizer = Tokenizer.from_file(TOKENIZERS["word_bpe_49k.json"])
    wanted = sorted((k is not None, k or 0, zlib.crc32(np.array([*tokenizer.encode(t or "", add_special_tokens=False).ids, 1], "<u4")))
                    for k, t in rows if k != 3)
    documents, sequences = defaultdict(list), defaultdict(list)
    for row in packed(docs, TOKENIZERS["word_bpe_49k.json"]).collect():
        documents[row.doc_id].append((row.start, bytes(row.ids), row.doc_tokens))
        sequences[row.sequence_id].append((row.offset, len(row.ids) // 4))
    documents.pop(3)
    found = []
    for doc_id, pieces in documents.items():
        pieces.sort()
        ids = b"".join(p[1] for p in pieces)
        assert [p[0] for p in pieces] == np.cumsum([0, *(len(p[1]) // 4 for p in pieces)]).tolist()[:-1]
        assert {p[2] for p in pieces} == {len(ids) // 4}
        found.append((doc_id is not None, doc_id or 0, zlib.crc32(ids)))
    assert sorted(found) == wanted
    for pieces in sequences.values():
        pieces.sort()
        ends = np.cumsum([size for _, size in pieces]).tolist()
        assert [offset for offset, _ in pieces] == [0, *ends[:-1]] and ends[-1] <= 2048 and ends[-1].bit_count() == 1


def test_an_empty_table_gives_no_pieces(spark):
    assert packed(spark.createDataFrame([], "doc_id long, text string"), TOKENIZERS["word_bpe_49k.json"]).count() == 0
