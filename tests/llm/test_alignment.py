"""Token alignment against a plain version that compares byte ranges."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

import pytest
import sentencepiece
from tokenizers import Tokenizer

from cdmflow.llm import alignment


def plain(texts: list[str | None]) -> list[tuple]:
    folder = os.environ["TOKENIZER_DIR"]
    first = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    values = alignment.byte_values()
    found, counts = [], Counter()
    for text in texts:
        a = first.encode(" " + (text or ""), add_special_tokens=False).ids if text else []
        b = second.encode(text) if text else []
        spans = []
        for ids, piece in ((a, lambda i: bytes(values[c] for c in first.id_to_token(i))),
                           (b, lambda i: bytes([int(second.id_to_piece(i)[1:-1], 16)]) if second.is_byte(i)
                            else second.id_to_piece(i).replace("▁", " ").encode())):
            joined, mine = b"", []
            for i in ids:
                mine.append((i, len(joined), len(joined) + len(piece(i))))
                joined += piece(i)
            spans.append(mine if text and joined == (" " + text).encode() else None)
        a, b = spans if None not in spans else ([], [])
        links = [(i, j) for i, s, e in a for j, t, f in b if s < f and t < e]
        cuts = sorted({e for _, _, e in a} & {e for _, _, e in b})
        groups = [[",".join(str(i) for i, s, _ in side if low <= s < high) for side in (a, b)] for low, high in zip([0, *cuts], cuts)]
        found.append((len(a), len(b), len(groups), links, ";".join("|".join(g) for g in groups)))
        counts.update(links)
    most = Counter()
    for (_, j), n in counts.items():
        most[j] = max(most[j], n)
    return [(a, b, g, len(links), sum(counts[p] == most[p[1]] for p in links), sum(counts[p] for p in links),
             hashlib.sha256(text.encode()).hexdigest() if text else "") for a, b, g, links, text in found]


@pytest.mark.parametrize("options", [{}, {"frequent": 20, "part": 50}])
def test_alignment_matches_a_plain_version(spark, options):
    rng = random.Random(2)
    words = ["the", "unbelievable", "Straße", "naïve", "日本語", "don't", "3.14159", "emoji😀", "x", "--", "<|endoftext|>", "<s>", "<0x41>"]
    texts = [None, "", " ", "  two  spaces ", "\n\tline\n\nbreak", "a" * 300, "▁ mark", "no break", "é", "\u0000", "ﬁ ²"]
    texts += ["".join(rng.choice(words) + rng.choice([" ", " ", " ", "  ", "\n", ""]) for _ in range(rng.randrange(1, 60))) for _ in range(40)]
    texts += texts[12:15]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, pairs string")
    found = {r.doc_id: tuple(r)[1:8] for r in alignment.aligned_tokens(docs, **options).collect()}
    assert found == dict(enumerate(plain(texts)))


def test_no_documents(spark):
    assert alignment.aligned_tokens(spark.createDataFrame([], "doc_id long, text string")).collect() == []
