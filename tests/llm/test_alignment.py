"""Aligned tokens against plain loops over every pair of tokens.  All texts are made up."""

import hashlib
import os
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from ledgerlens.llm import alignment

TEXTS = [
    None, "", " ", "a", "The quick brown foxes, unbelievably 12345 quick!", "Straßenbahnhaltestelle über día niño",
    "<|endoftext|> <s> </s> <unk>", "blocks ▁ are left out", "tabs\tand\r\nlines\x00  end  ", "日本語 \U0001f600\U0001f600 é",
    "antidisestablishmentarianism " * 300, "The quick brown foxes, unbelievably 12345 quick!",
]


def plain(texts):
    """Tokens with the bytes they cover, groups and links, text by text."""
    folder = os.environ["TOKENIZER_DIR"]
    first = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    symbols = alignment.byte_symbols()
    out = []
    for text in texts:
        a = first.encode(" " + (text or ""), add_special_tokens=False).ids
        b = second.encode(text or "")
        ours = [bytes(symbols[c] for c in first.id_to_token(i)) for i in a]
        theirs = [bytes([int(p[3:5], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode() for i in b for p in [second.id_to_piece(i)]]
        if not text or not b"".join(ours) == b"".join(theirs) == b" " + text.encode():
            out.append(([], []))
            continue
        a_ends, b_ends = np.cumsum([len(x) for x in ours]), np.cumsum([len(x) for x in theirs])
        groups = []
        for cut in sorted(set(a_ends) & set(b_ends)):
            before = groups[-1][0] if groups else 0
            groups.append((cut, [i for i, e in zip(a, a_ends) if before < e <= cut], [i for i, e in zip(b, b_ends) if before < e <= cut]))
        links = [
            (i, j) for i, e, x in zip(a, a_ends, ours) for j, f, y in zip(b, b_ends, theirs) if e - len(x) < f and f - len(y) < e
        ]
        out.append((groups, links))
    return out


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(i, t, "x", i) for i, t in enumerate(TEXTS)] + [(4, TEXTS[4], "x", 0), (None, "no id", "x", 0)]
    return spark.createDataFrame(rows, "doc_id long, text string, slice string, links int").repartition(3)


def test_alignment_equals_comparing_all_tokens(documents):
    texts = TEXTS + [TEXTS[4], "no id"]
    expected = plain(texts)
    count = Counter(pair for _, links in expected for pair in links)
    most = defaultdict(int)
    for (_, j), n in count.items():
        most[j] = max(most[j], n)
    rows = []
    for i, (groups, links) in zip([*range(len(TEXTS)), 4, None], expected):
        written = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for _, a, b in groups)
        rows.append((
            i, sum(len(a) for _, a, _ in groups), sum(len(b) for _, _, b in groups), len(groups), len(links), written,
            sum(count[p] == most[p[1]] for p in links), sum(count[p] for p in links),
        ))
    got = alignment.with_link_counts(alignment.align_tokens(documents, max_bytes=100)).collect()
    assert sorted(map(tuple, got), key=str) == sorted(rows, key=str)
    assert rows[7][1:6] == (0, 0, 0, 0, "") and rows[6][3] > 0


def test_alignment_of_no_documents(documents):
    empty = alignment.with_link_counts(alignment.align_tokens(documents.limit(0)))
    assert empty.count() == 0 and empty.columns[-2:] == ["n_best", "count_sum"]


def test_pointers_lead_through_long_chains():
    # ends that meet only after 1,000 staggered tokens
    first, second = np.array([*range(2, 2001, 2), 2001]), np.array([*range(1, 2001, 2), 2001])
    assert set(alignment.last_of_group(first, second)) == {len(first) - 1}
