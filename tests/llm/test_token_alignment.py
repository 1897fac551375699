import collections
import hashlib
import os

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from vigil.llm.packing import tokenizer_file
from vigil.llm.token_alignment import PieceTokens, align_documents, last_tokens

pytestmark = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs the vocabulary files")


def plain_alignment(rows):
    """The same results, token by token, with the tokenizers as they come."""
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer, decoders

    coder = Tokenizer.from_file(tokenizer_file())
    coder.encode_special_tokens = True
    pieces = SentencePieceProcessor(model_file=tokenizer_file("piece_bpe_32k.model"))
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte_of = {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(sorted(set(range(256)) - set(visible)))}
    assert isinstance(coder.decoder, decoders.ByteLevel)
    documents, counts = {}, collections.Counter()
    for doc_id, text in rows:
        whole, documents[doc_id] = (" " + (text or "")).encode(), None
        a = [(i, bytes(byte_of[c] for c in coder.id_to_token(i))) for i in coder.encode(whole.decode(), add_special_tokens=False).ids]
        b = [(i, bytes([int(pieces.id_to_piece(i)[3:5], 16)]) if pieces.is_byte(i) else pieces.id_to_piece(i).replace("▁", " ").encode())
             for i in pieces.encode(text or "")]
        if not text or any(b"".join(t for _, t in side) != whole for side in (a, b)):
            continue
        spans = []
        for side in (a, b):
            ends = np.cumsum([len(t) for _, t in side]).tolist()
            spans.append([(i, s, e) for (i, _), s, e in zip(side, [0, *ends], ends)])
        cuts = sorted({e for *_, e in spans[0]} & {e for *_, e in spans[1]})
        groups = [[[i for i, s, e in side if lo <= s and e <= hi] for side in spans] for lo, hi in zip([0, *cuts], cuts)]
        links = [(i, j) for i, s, e in spans[0] for j, t, f in spans[1] if s < f and t < e]
        written = ";".join("|".join(",".join(map(str, side)) for side in group) for group in groups)
        documents[doc_id] = (len(a), len(b), len(groups), links, hashlib.sha256(written.encode()).hexdigest())
        counts.update(set(links))
    top = {}
    for (a, _), n in counts.items():
        top[a] = max(top.get(a, 0), n)
    return {i: (0, 0, 0, 0, 0, 0, "") if d is None else (
        *d[:3], len(d[3]), sum(counts[x] == top[x[0]] for x in d[3]), sum(counts[x] for x in d[3]), d[4]) for i, d in documents.items()}


def test_alignment_equals_a_plain_one(spark):
    texts = [None, "", " ", "plain words, twice; plain words", "a <|endoftext|> b</s>", "the mark ▁ is lost", "日本語 éèê \x00 🙂🙂",
             "  two  spaces\n\n\ttabs ", "unbelievable antidisestablishmentarianism " * 30, "plain words, twice; plain words"]
    rows = list(enumerate(texts))
    docs = spark.createDataFrame([(i, t, 5) for i, t in rows], "doc_id long, text string, pairs int").repartition(3)
    files = tokenizer_file(), tokenizer_file("piece_bpe_32k.model")
    assert {r[0]: tuple(r[1:]) for r in align_documents(docs, *files).collect()} == plain_alignment(rows)
    assert align_documents(docs.limit(0), *files).count() == 0


@given(st.lists(st.integers(1, 4), min_size=1, max_size=60), st.randoms())
def test_every_token_finds_the_last_one_of_its_group(sizes, random):
    ends_a = np.cumsum(sizes)
    inner = [e for e in range(1, int(ends_a[-1])) if random.random() < 0.4]
    ends_b = np.array([*inner, ends_a[-1]])
    shared = np.intersect1d(ends_a, ends_b)
    last = last_tokens(ends_a, ends_b)
    expected = shared[np.searchsorted(shared, np.concatenate([ends_a, ends_b]))]
    assert (ends_a[last] == expected).all()


def test_long_texts_are_encoded_in_parts(monkeypatch):
    coder = PieceTokens(tokenizer_file("piece_bpe_32k.model"))
    text = "some words  with double spaces\n and lines " * 50
    whole = coder.encode(text).tolist()
    monkeypatch.setattr("vigil.llm.token_alignment.LONG_TEXT", 70)
    assert coder.encode(text).tolist() == whole
