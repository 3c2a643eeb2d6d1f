"""Token alignment against a plain version, on texts made up for these tests."""

from __future__ import annotations

import hashlib
from collections import Counter

import numpy as np
import sentencepiece
from tokenizers import Tokenizer

from tripscope.llm import token_alignment
from tripscope.llm.bpe import byte_letters
from tripscope.llm.queries import tokenizer_folder_file

SCHEMA = "doc_id long, text string, n_a string, pairs int"
TEXTS = [
    "Hello world, tokenization differs!", "Étion dans l'eau — çà et là 漢字 🙂", "  two  spaces\n\n\tand tabs ", None, "", " ", "x",
    "unbelievably long compoundwordswithoutanyspaces", "<|endoftext|> and <s> are text", "a ▁ sign", "12345 67,89", "\x00 control",
    "Hello world, tokenization differs!", "ab" * 3000, "gap" + " " * 1500 + "end", "tail" + "\n" * 1200, "word " * 5000,
]


def expected(texts: list[str | None]) -> list[tuple]:
    """All figures by comparing each end of a token with all others of its text."""
    a_side = Tokenizer.from_file(tokenizer_folder_file("byte_bpe_50k.json"))
    a_side.encode_special_tokens = True
    b_side = sentencepiece.SentencePieceProcessor(model_file=tokenizer_folder_file("piece_bpe_32k.model"))
    letters = byte_letters()
    found, counts = [], Counter()
    for text in texts:
        a = [(i, bytes(letters[c] for c in a_side.id_to_token(i))) for i in a_side.encode(f" {text}", add_special_tokens=False).ids] if text else []
        pieces = [(i, b_side.id_to_piece(i)) for i in b_side.encode(text or "")]
        b = [(i, bytes([int(p[3:5], 16)]) if b_side.is_byte(i) else p.replace("▁", " ").encode()) for i, p in pieces]
        if not {b"".join(t for _, t in a), b"".join(t for _, t in b)} == {f" {text}".encode()}:
            a, b = [], []
        ends = [dict(zip(np.cumsum([len(t) for _, t in side]).tolist(), [i for i, _ in side])) for side in (a, b)]
        shared = sorted(ends[0].keys() & ends[1].keys())
        links = [(ends[0][e], ends[1][e]) for e in shared]
        counts.update(links)
        groups = [
            "|".join(",".join(str(side[e]) for e in sorted(side) if low < e <= high) for side in ends)
            for low, high in zip([0, *shared], shared)
        ]
        found.append((len(a), len(b), links, hashlib.sha256(";".join(groups).encode()).hexdigest() if a else ""))
    best = Counter()
    for (_, b), n in counts.items():
        best[b] = max(best[b], n)
    return [
        (i, n_a, n_b, len(links), len(links), sum(counts[x] == best[x[1]] for x in links), sum(counts[x] for x in links), digest)
        for i, (n_a, n_b, links, digest) in enumerate(found)
    ]


def align(docs):
    return token_alignment.align_documents(docs, tokenizer_folder_file("byte_bpe_50k.tiktoken"), tokenizer_folder_file("piece_bpe_32k.model"))


def test_alignment_matches_plain_version(spark, monkeypatch):
    docs = spark.createDataFrame([(i, t, "clash", 1) for i, t in enumerate(TEXTS)], SCHEMA).repartition(3)
    assert sorted(tuple(r) for r in align(docs).collect()) == expected(TEXTS)


def test_empty_table_and_missing_ids(spark):
    assert align(spark.createDataFrame([], SCHEMA)).count() == 0
    found = align(spark.createDataFrame([(None, "same", None, None)] * 2, SCHEMA)).collect()
    assert len(found) == 2 and found[0]["count_sum"] == 2 * found[0]["n_links"]


def test_overlaps_in_slices(monkeypatch):
    monkeypatch.setattr(token_alignment, "SLICE_TOKENS", 3)
    r = np.random.default_rng(2)
    ends = [np.append(np.sort(r.choice(np.arange(1, 200), n, replace=False)), 200) for n in (70, 50)]
    found = set(zip(*(x.tolist() for x in token_alignment.overlaps(*ends))))
    begins = [np.append(0, e[:-1]) for e in ends]
    shared = np.minimum.outer(ends[0], ends[1]) - np.maximum.outer(begins[0], begins[1])
    assert found == {(int(i), int(j), int(shared[i, j])) for i, j in zip(*np.nonzero(shared > 0))}


def test_product_of_unordered_rows():
    a, b = (np.random.default_rng(i).integers(0, 2, (9, 9)) for i in (1, 2))
    csr = lambda m: token_alignment.Csr(np.append(0, np.cumsum(m.sum(axis=1))), np.nonzero(m)[1])
    out = np.zeros((9, 9), int)
    rows, columns, values = token_alignment.product(csr(a), csr(b))
    out[rows, columns] = values
    assert (out == a @ b).all()
