"""Alignment of two tokenizers against one that goes byte by byte."""

import os
import random
from collections import Counter, defaultdict

from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from hostlens.llm import alignment

FOLDER = os.environ["TOKENIZER_DIR"]
FILES = os.path.join(FOLDER, "byte_bpe_50k.json"), os.path.join(FOLDER, "piece_bpe_32k.model")
#: Invented texts with characters of many bytes, blanks of all kinds and strings of special tokens.
ODD = ["", None, " ", "  ", "\n", "a", "a ", "a  b   c ", " \n a\n\n b \tc\n", "x <s> </s> y<|endoftext|>  z", "naïve 🦖🦖 café", "中文字 。ok 한국",
       "has ▁ mark", "\x00 nul \x1c\x85 x", "a\r b;\r\n c\r", "é ́ ", " no break 　 x", "<0x41> A", "'s it's  's"]


def _by_bytes(texts):
    """groups and linked pairs of every text, from the tokens that cover each byte."""
    a, b = Tokenizer.from_file(FILES[0]), SentencePieceProcessor(model_file=FILES[1])
    a.encode_special_tokens = True
    # The byte-level alphabet, read off the tokenizer's own encodings of single characters.
    letters = alignment._byte_alphabet()
    out = []
    for text in texts:
        raw = f" {text}".encode()
        a_ids, b_ids = (a.encode(f" {text}", add_special_tokens=False).ids, b.encode(text)) if text else ([], [])
        a_bytes = [bytes(letters[c] for c in a.id_to_token(k)) for k in a_ids]
        b_bytes = [bytes([int(p[3:5], 16)]) if b.is_byte(k) else p.replace("▁", " ").encode()
                   for k in b_ids for p in [b.id_to_piece(k)]]
        if not text or b"".join(a_bytes) != raw or b"".join(b_bytes) != raw:
            out.append(([], [], [], Counter()))
            continue
        a_of, b_of = ([k for k, x in enumerate(tokens) for _ in x] for tokens in (a_bytes, b_bytes))
        groups, begin = [], 0
        for at in range(1, len(raw) + 1):
            if at == len(raw) or (a_of[at] != a_of[at - 1] and b_of[at] != b_of[at - 1]):
                groups.append("|".join(",".join(str(ids[k]) for k in sorted(set(of[begin:at]))) for ids, of in ((a_ids, a_of), (b_ids, b_of))))
                begin = at
        out.append((a_ids, b_ids, groups, Counter((a_ids[x], b_ids[y]) for x, y in set(zip(a_of, b_of)))))
    return out


def _texts():
    rng = random.Random(7)
    words = ["".join(rng.choice(["a", "e", "st", "n", "é", "ß", "🦖", ".", "'s", "X", "9"]) for _ in range(rng.randint(1, 7))) for _ in range(150)]
    return ODD + [rng.choice(["", " "]) + "".join(rng.choice(words) + rng.choice([" "] * 8 + ["  ", "\n", " \n", "\t"])
                                                  for _ in range(rng.choice([1, 9, 80, 900]))) for _ in range(60)]


def test_links_and_counts_match_an_alignment_by_bytes(spark):
    texts = _texts()
    expected = _by_bytes(texts)
    holders = Counter(pair for *_, links in expected for pair in links)
    most = defaultdict(int)
    for (a, _), n in holders.items():
        most[a] = max(most[a], n)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "1 AS groups", "2 AS block")
    blocks = alignment.aligned_blocks(docs.repartition(4), *FILES)
    found = {row.doc_id: row for row in alignment.with_link_counts(blocks).collect()}
    assert len(found) == len(texts)
    for k, (a_ids, b_ids, groups, links) in enumerate(expected):
        row = found[k]
        assert (row.n_a, row.n_b, row.n_groups, row.groups) == (len(a_ids), len(b_ids), len(groups), ";".join(groups)), texts[k]
        assert row.n_links == sum(links.values())
        assert row.count_sum == sum(holders[pair] * times for pair, times in links.items())
        assert row.n_best == sum(times for pair, times in links.items() if holders[pair] == most[pair[0]])


def test_a_long_text_and_a_full_memory_change_nothing(monkeypatch):
    text = " ".join(t for t in _texts() if t and "▁" not in t)
    whole = alignment.Aligner(*FILES).align([text, "a"])
    monkeypatch.setattr(alignment, "REMEMBERED", 5)
    monkeypatch.setattr(alignment.parts, "__defaults__", (*alignment.parts.__defaults__[:-1], 50))
    aligner = alignment.Aligner(*FILES)
    aligner.align(["b c d e f g h i"])
    aligner.align([text])
    assert len(aligner._known) == 8
    alone = aligner.align([text])
    assert alone[0][0].tolist() == whole[0][0].tolist() and alone[1][0] == whole[1][0] and alone[1][0]


def test_no_rows_and_null_ids(spark):
    empty = alignment.aligned_blocks(spark.createDataFrame([], "doc_id long, text string"), *FILES)
    assert alignment.with_link_counts(empty).count() == 0
    same = spark.createDataFrame([(None, "a b"), (None, "a b"), (1, None)], "doc_id long, text string").coalesce(1)
    rows = alignment.with_link_counts(alignment.aligned_blocks(same, *FILES)).collect()
    assert sorted((row.n_links, row.count_sum) for row in rows) == [(0, 0), (2, 4), (2, 4)]
