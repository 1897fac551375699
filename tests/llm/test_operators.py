"""Text operators on small rows; all texts, chats and credentials are made up for the tests."""

import collections
import hashlib
import math
import os
import re
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from vigil.llm import chat, decontamination, html_text, likelihood, packing, quality, secrets, spotsigs, toxicity, words
from vigil.llm.components import connected_components
from vigil.llm.ngram_join import ngram_components
from vigil.llm.signature_tree import SignatureTree, link_sets
from vigil.llm.subwords import load_lattice

DOCS = "doc_id long, text string, lang string, source string, n_chars long"
ODD = [None, "", " \n\t", "one", "x" * 30_000, "word " * 6_000]


def docs_of(spark, texts, first=0):
    return spark.createDataFrame([(first + i, t, None, None, None) for i, t in enumerate(texts)], DOCS)


def prose(rng, n, vocabulary=400):
    return " ".join(f"w{i}" for i in rng.integers(0, vocabulary, n))


@settings(max_examples=60, deadline=None)
@given(st.text(alphabet=" \n\x0b\x1c\xa0aBcé", max_size=40))
def test_words_are_runs_without_ascii_space(text):
    found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
    hashes = words.word_hashes(text.encode())
    assert len(hashes) == len(found)
    assert [a == b for a in hashes for b in hashes] == [a == b for a in found for b in found]


def test_components_ignore_nulls_and_self_links(spark):
    links = [(5, 3), (3, 9), (9, 12), (7, 7), (20, 21), (21, 22), (22, 20), (None, 1), (5, 3)]
    found = connected_components(spark.createDataFrame(links, "a long, b long"))
    assert {r["node"]: r["component"] for r in found.collect()} == {3: 3, 5: 3, 9: 3, 12: 3, 20: 20, 21: 20, 22: 20}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_signature_tree_prunes_no_pair_that_matches():
    rng = np.random.default_rng(1)
    base = [np.unique(rng.integers(0, 2**63, n, dtype=np.uint64)) for n in rng.integers(1, 400, 40)]
    sets = [np.sort(rng.choice(b, max(1, int(len(b) * s)), replace=False)) for b in base for s in (1, 0.9, 0.8, 0.6)]
    kept = {(min(i, j), max(i, j)) for p, q in SignatureTree(sets).candidates(0.8) for i, j in zip(p.tolist(), q.tolist())}
    near = lambda a, b: len(np.intersect1d(a, b)) / len(np.union1d(a, b))
    wanted = {(i, j) for j in range(len(sets)) for i in range(j) if near(sets[i], sets[j]) >= 0.8}
    assert wanted <= kept and len(kept) < len(sets) ** 2 / 8
    ids = np.arange(len(sets))[::-1]
    _, linked = link_sets(ids, sets, 80)
    assert all(linked[i] == linked[j] for i, j in wanted)


def test_ngram_join_equals_brute_force(spark):
    rng = np.random.default_rng(2)
    texts = list(ODD)
    for n in (3, 20, 60, 200, 200):
        text = prose(rng, n).split()
        for edits in (0, 0, 1, 2, 4, 8):
            copy = list(text)
            for at in rng.integers(0, n, edits):
                copy[at] = "new"
            texts.append(" ".join(copy))
    sets = [{tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if (w := (t or "").split()) else set() for t in texts]
    root = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and len(a & b) >= 0.8 * len(a | b):
                    root[i] = min(root[i], root[j])
    clashing = docs_of(spark, texts).withColumn("id", F.lit("x")).withColumn("component", F.lit(1))
    for block in (1_500_000, 50):  # whole neighbourhoods, and neighbourhoods dealt out in blocks
        found = ngram_components(clashing, block_shingles=block).collect()
        assert {r["doc_id"]: r["component_id"] for r in found} == dict(enumerate(root))
        assert {r["doc_id"]: r["n_shingles"] for r in found} == {i: len(s) for i, s in enumerate(sets)}
    assert ngram_components(docs_of(spark, [])).count() == 0
    twice = docs_of(spark, ["a b c d e f"]).unionByName(docs_of(spark, ["a b c d e f"]))
    assert [r["component_id"] for r in ngram_components(twice).collect()] == [0, 0]


def test_secrets_are_linked_only_in_company(spark):
    texts = [
        "password: token: abcdefghijklmn", 'API_KEY = "abcdefghijkl1"', "AKIA" + "Q" * 14, "AKIA" + "Q" * 13, "é 0123456789abcdef",
        "user=anna 9aZk3Lq8Xw2Pf7Tn5Rv1", "user=anna", "9aZk3Lq8Xw2Pf7Tn5Rv1", "user=anna" + " x" * 400 + " 9aZk3Lq8Xw2Pf7Tn5Rv1", *ODD]
    found = [r["spans"] for r in secrets.scan_secrets(docs_of(spark, texts)).orderBy("doc_id").collect()]
    assert found[:9] == ["", "assign:0:24", "access:0:18", "", "hex:2:18", "identifier:0:9,secret:10:30", "", "", ""]
    assert found[9:] == [""] * len(ODD)
    masked = secrets.redact_secrets(docs_of(spark, texts)).orderBy("doc_id").collect()
    assert [masked[i]["text"] for i in (2, 5, 6, 9)] == ["[REDACTED]", "[REDACTED] [REDACTED]", "user=anna", None]


def test_account_names_may_have_a_prefix():
    for name in ("DB_USER", "AZURE_CLIENT_ID", "AWS_ACCESS_KEY_ID", "user"):  # made-up environment files
        text = f"{name}=anna\nDB_PASS=9aZk3Lq8Xw2Pf7Tn5Rv1\nMODE=test"
        kinds = [kind for _, _, kind in secrets.linked_spans(text, secrets.base_spans(text))]
        assert kinds == ["identifier", "secret"] and "9aZk3" not in secrets.redact(text)
    assert secrets.redact("superuser=anna DB_PASS=9aZk3Lq8Xw2Pf7Tn5Rv1").startswith("superuser=anna DB")


def test_links_and_file_names_are_no_secrets():
    """All credentials here are made up for the test."""
    plain = "download https://example.org/a/b and check file report_2024_final_version3 today"
    for text in (plain, plain + " password: abcdefghijkl", "user=anna " + plain, "user=anna https://example.org/x/9aZk3Lq8Xw2Pf7Tn5Rv1"):
        kept = secrets.redact(text)
        assert "https://example.org/" in kept and ("report" not in text or "report_2024_final_version3" in kept)
    assert secrets.redact("see postgres://anna:pw1@db.test/x now") == "see [REDACTED] now"
    assert secrets.redact("DB_HOST=db.test:5432 ok") == "DB_HOST=db.test:5432 ok"
    assert secrets.redact("DB_HOST=db.test:5432 9aZk3Lq8Xw2Pf7Tn5Rv1") == "DB_[REDACTED] [REDACTED]"


def test_base_secrets_equal_a_plain_search(spark):
    """Random joins of made-up parts, against a search written character by character."""
    rng = np.random.default_rng(4)
    parts = ["token", "API_KEY", "apikey", '"', "'", " ", ":", "=", "abcdefghijkl", "x9/+", "AKIA", "Q7" * 7, "0f" * 8, "é", "\n", "PassWord", "0f" * 4]
    texts = ["".join(parts[i] for i in rng.integers(0, len(parts), 14)) for _ in range(400)] + ODD

    def runs(text, start, chars):
        end = start
        while end < len(text) and text[end] in chars:
            end += 1
        return end

    letters = "abcdefghijklmnopqrstuvwxyz"
    value = letters + letters.upper() + "0123456789+/_.=-"

    def assignment(text, at):
        for word in ("password", "passwd", "secret", "token", "api_key", "apikey"):
            if text[at : at + len(word)].lower() == word:
                i = at + len(word)
                i = runs(text, i + (text[i : i + 1] in ('"', "'") and i < len(text)), " ")
                if text[i : i + 1] in (":", "="):
                    i = runs(text, i + 1, " ")
                    i += i < len(text) and text[i] in "\"'"
                    return i, runs(text, i, value)
        return None

    def plain(text):
        spans, at = [], 0
        while at < len(text):
            found = assignment(text, at)
            if found and found[1] > found[0]:
                spans += [(at, found[1], "assign")] if found[1] - found[0] >= 12 else []
                at = found[1]
            else:
                at += 1
        for kind, lead, chars, least in (("access", "AKIA", letters.upper() + "0123456789", 18), ("hex", "", "0123456789abcdef", 16)):
            at = 0
            while at < len(text):
                end = runs(text, at + len(lead), chars) if text.startswith(lead, at) else at
                if end > at + len(lead):
                    spans += [(at, end, kind)] if end - at >= least else []
                    at = end
                else:
                    at += 1
        return spans

    found = secrets.scan_secrets(docs_of(spark, texts)).orderBy("doc_id").collect()
    for row, text in zip(found, texts):
        spans = sorted(plain(text or ""), key=lambda s: (s[0], ("assign", "access", "hex").index(s[2])))
        kinds = [k for _, _, k in spans]
        assert [row["n_assign"], row["n_access"], row["n_hex"]] == [kinds.count(k) for k in ("assign", "access", "hex")]
        assert row["base_sha256"] == hashlib.sha256(",".join(f"{k}:{a}:{b}" for a, b, k in spans).encode()).hexdigest()
    assert sum(r["n_assign"] > 0 for r in found) > 5 and sum(r["n_hex"] > 0 for r in found) > 5
    assert secrets.scan_secrets(docs_of(spark, [])).count() == 0


def test_spot_fingerprints(spark):
    text = "the quick brown fox is on a hill with many green trees and the small river"
    assert spotsigs.fingerprint(text.encode()) == spotsigs.fingerprint(text.upper().encode())
    assert spotsigs.likeness(spotsigs.fingerprint(text.encode()), spotsigs.fingerprint((text + " ends here").encode())) > 0.6
    assert spotsigs.fingerprint(None) == spotsigs.fingerprint(b" ") == "" and spotsigs.likeness("", "") == 1
    rows = docs_of(spark, [text, text, *ODD]).withColumn("other", F.lit(text))
    found = spotsigs.fingerprint_pairs(rows, "text", {"other": "other"}).orderBy("doc_id").collect()
    assert [r["near_other"] for r in found][:3] == [1.0, 1.0, 0.0]
    groups = spotsigs.spot_groups(rows.drop("other")).where("doc_id < 2").collect()
    assert {r["component_id"] for r in groups} == {0}


def test_html_shows_what_a_page_shows(spark):
    page = """<html><head><title>no</title><style>.ad{display:none}</style></head><h1>Head &amp; x</h1><p>one<p>two
      <b>bold</b><br>next<div class=ad>gone</div><ul><li>a<li>b<ol><li>x<li><p>y</ol></ul>
      <table><tr><th>name<th>n<tr><td>long cell<td>1</table><p hidden>no<div style="display: none">no</div>5 < 6"""
    assert html_text.render(page).split("\n") == [
        "Head & x", "", "one", "", "two bold", "next", "", "  - a", "  - b", "    1. x", "    2. y", "",
        "name       n", "long cell  1", "", "5 < 6"]
    rows = spark.createDataFrame([(1, None), (2, ""), (3, "<b"), (4, "<div>" * 20_000 + "deep"), (5, "</p></x>")], "page_id int, html string")
    found = [r["text"] for r in html_text.render_pages(rows.withColumn("text", F.lit(0))).orderBy("page_id").collect()]
    assert found[0] == found[1] == found[4] == "" and found[3] == "deep"


def test_html_keeps_what_only_other_media_hide():
    page = "<style>.big{display:none} @media print{.menu{display:none}} @media (max-width:600px){.wide{display:none}} .ad{color:red;display:none}</style>"
    page += "<style media=print>.note{display:none}</style><style>@media screen and (min-width: 40em){.small{display:none} .big{display:block}}</style>"
    page += "".join(f"<p class={c}>{c}</p>" for c in ("menu", "wide", "ad", "note", "small", "big", "end"))
    assert html_text.render(page).split() == ["menu", "wide", "note", "big", "end"]


def test_html_shows_text_of_formulas_and_drawings():
    page = """Area <math><semantics><mrow><mi>a</mi><mo>=</mo><mn>2</mn></mrow><annotation>tex</annotation></semantics></math>
      <svg><title>no</title><defs/><path d="M0 0"/><g><text x=1>North <tspan>pole</tspan></text><text>South</text></g>no</svg>end"""
    assert html_text.render(page) == "Area a=2 North pole South end"


def test_packing_places_every_token_once(spark):
    rng = np.random.default_rng(4)
    texts = [*ODD, *(prose(rng, int(n)) for n in rng.integers(1, 900, 120)), *["same text again"] * 40,
             "one<|endoftext|> two", "a" + " " * 1_100_000 + "b"]
    path = packing.tokenizer_file()
    encoder = Tokenizer.from_file(path)
    ids = {i: np.array([*encoder.encode(t or "").ids, packing.END_ID], "<u4") for i, t in enumerate(texts)}
    found = packing.pack_documents(docs_of(spark, texts).withColumn("length", F.lit("x")), path, window=512).toPandas()
    for doc, part in found.groupby("doc_id"):
        part = part.sort_values("start")
        assert part.start.tolist() == [0, *part.length.cumsum()[:-1]] and part.length.sum() == len(ids[doc]) == part.doc_tokens.iloc[0]
        assert [zlib.crc32(ids[doc][a:a + n]) for a, n in zip(part.start, part.length)] == part.ids_crc32.tolist()
        assert np.concatenate(part.ids.tolist()).tolist() == ids[doc].tolist()
    for _, part in found.groupby("sequence_id"):
        part = part.sort_values("offset")
        assert part.offset.tolist() == [0, *part.length.cumsum()[:-1]] and part.length.sum() <= 512
    assert found.doc_id.nunique() == len(texts) and found.length.sum() / 512 / found.sequence_id.nunique() > 0.95
    assert packing.pack_documents(docs_of(spark, []), path).count() == 0
    places = packing.pack_documents(docs_of(spark, texts), path, window=512, with_ids=False).toPandas()
    order = ["doc_id", "start"]
    assert places.sort_values(order).values.tolist() == found.drop(columns="ids").sort_values(order).values.tolist()


def test_index_search_equals_plain_bm25():
    rng = np.random.default_rng(5)
    items = [(i, prose(rng, int(n), 900)) for i, n in enumerate(rng.integers(5, 60, 150))]
    index = decontamination.ItemIndex(items)
    for item, text in items[::10]:
        hidden = f"{prose(rng, 300)} {text} {prose(rng, 300)}"
        assert item in index.matches(hidden.encode(), 0.5, 0.5)
    assert not index.matches(prose(rng, 3_000, 90_000).encode(), 0.5, 0.5)
    assert decontamination.ItemIndex([]).matches(b"any text", 0.5, 0.5) == {}


def test_contaminated_documents_are_found(spark):
    rng = np.random.default_rng(6)
    item = "What is the capital of the made up country Zubrowka? It is the old town of Lutz."
    items = spark.createDataFrame([(1, item), (2, None), (3, ""), (4, prose(rng, 40))], "item_id int, text string")
    texts = [f"{prose(rng, 200)} {item} {prose(rng, 200)}", prose(rng, 400), item.upper(), *ODD]
    found = decontamination.contaminated(docs_of(spark, texts), items).collect()
    assert {(r["doc_id"], r["item_id"]) for r in found} == {(0, 1), (2, 1)}
    assert decontamination.contaminated(docs_of(spark, texts), items.where("false")).count() == 0


def test_items_with_a_short_last_sentence_are_found_among_junk():
    item = "The old mill of Lutz grinds its corn with water from the river Zub. Why is that so?\nSlow."
    index = decontamination.ItemIndex([(1, item), (2, "Another made up question about nothing at all? It has no answer in any book.")])
    assert [len(p.split()) >= decontamination.PART_WORDS for p in decontamination.split_item(item)] == [True, True]
    for text in (item, item + "&&& more", item + "more", "junk" + item, f"«{item}»…", item.replace("?", " ?")):
        assert list(index.matches(f"before {text} after".encode(), 0.5, 0.5)) == [0]
    assert not index.matches(item[:40].encode(), 0.5, 0.5)


def test_severity_rises_with_marked_words(spark):
    rng = np.random.default_rng(7)
    bad = ["badword", "worseword", "worstword", "vileword"]  # stand for insults
    held = [i % 5 if i % 4 == 0 else 0 for i in range(3_000)]
    texts = [prose(rng, 60) + "".join(f" {w}" for w in bad[: held[i]]) for i in range(3_000)]
    labels = np.array([n > 0 for n in held], int)
    sets = [toxicity.text_words(t.encode()) for t in texts]
    model = toxicity.fit_severity(sets[:2_000], labels[:2_000])
    scores = np.array([model.expected(t.encode()) for t in texts[2_000:]])
    means = [scores[np.array(held[2_000:]) == k].mean() for k in range(5)]
    assert means == sorted(means) and means[0] < toxicity.REJECT < means[1] and np.all(np.diff(model.thresholds) >= 0)
    found = toxicity.with_severity(docs_of(spark, ODD).withColumn("severity", F.lit("x")), model).collect()
    assert len(found) == len(ODD) and all(r["severity"] < toxicity.REJECT for r in found)
    assert toxicity.fit_severity([], np.zeros(0)).expected(b"text") < 0.01


def test_lattice_sums_over_all_segmentations():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    lattice, model = load_lattice(path), SentencePieceProcessor(model_file=path)
    usable = {
        p.replace("▁", " ").encode() for i in range(model.get_piece_size())
        if (p := model.id_to_piece(i)) == p.lower() and "▁" not in p[1:] and not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))}
    assert usable <= set(lattice.pieces)
    log = {p: math.exp(v) for p, v in zip(lattice.pieces, lattice.log)}
    longest = sorted((p.strip() for p in usable if p.strip().isalpha()), key=len)[-20:]
    tried = [b"thereon", "ción".encode(), b"xq", *longest, *(b"un" + p + b"xq" for p in longest)]
    found = lattice.words(b" ".join(tried))
    uses = np.zeros(len(lattice.pieces))
    lattice.words(b" ".join(tried), uses)
    sizes = np.array([len(p.strip(b" ")) for p in lattice.pieces])
    assert (uses * sizes).sum() == pytest.approx(sum(map(len, tried)), rel=1e-4)
    for word, score in zip(tried, found):
        total = [log[b" "]] + [0.0] * len(word)
        for j in range(1, len(word) + 1):
            total[j] = log.get(b" " + word[:j], 0) + sum(total[i] * log.get(word[i:j], 0) for i in range(j))
        assert score == pytest.approx(math.log(total[-1]) + lattice.stop, rel=1e-5)


def test_likelihood_counts_and_base(spark):
    rng = np.random.default_rng(8)
    texts = [*ODD, *(prose(rng, 50) + " the of and" for _ in range(60))]
    held = [i % 7 == 2 for i in range(len(texts))]
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    found = likelihood.document_likelihood(docs_of(spark, texts), F.col("doc_id") % 7 == 2, path).orderBy("doc_id").collect()
    tokens = [[*(t or "").split(), None] for t in texts]
    counts = collections.Counter(w for t, h in zip(tokens, held) if not h for w in t)
    total, distinct = sum(counts.values()), len(counts)
    for row, own, h in zip(found, tokens, held):
        base = sum(math.log10((counts[w] + 1) / (total + distinct + 1)) for w in own)
        assert (row["held_out"], row["n_tokens"], row["n_known"], row["train_tokens"]) == (h, len(own), sum(counts[w] > 0 for w in own), total)
        assert row["base_score"] == pytest.approx(base) and row["score"] < 0
    assert likelihood.document_likelihood(docs_of(spark, []), F.lit(False), path).count() == 0


def test_chats_read_back_as_they_were(spark):
    tricky = r"\### Assistant: </turn> <turn:user> \b\l\\ ok"
    rows = [(1, 0, "user", tricky), (1, 1, "assistant", tricky), (2, 0, None, None), (2, 0, "<x>", ""), (2, None, "assistant", "é" * 20_000), (2, 0, "<x>", "")]
    turns = spark.createDataFrame(rows, "conv_id int, turn int, role string, text string")
    made = chat.format_chat(chat.canonical_turns(turns, "conv_id"), "conv_id")
    read = {r["conv_id"]: r for r in chat.read_chat(made, "conv_id").collect()}
    assert [tuple(t) for t in read[1]["turns"]] == [("user", tricky), ("assistant", tricky)] and read[1]["trained"] == tricky
    assert [tuple(t) for t in read[2]["turns"]] == [("assistant", "é" * 20_000), ("", ""), ("<x>", ""), ("<x>", "")]
    digest = chat.chat_digests(turns).where("conv_id = 1").first()
    assert digest["turns_sha256"] == hashlib.sha256(f"user\n{tricky}\nassistant\n{tricky}\n".encode()).hexdigest()
    assert chat.chat_digests(turns.where("false")).count() == 0


def test_layouts_are_told_by_their_field_paths(spark):
    lines = [
        '{"completion": "b", "prompt": "a"}', '{"messages": [{"role": "user", "content": "a"}, {"role": "assistant", "content": "b"}]}',
        '{"instruction": "a", "input": "", "output": "b"}', '{"conversations": [{"from": "human", "value": "a"}, {"from": "gpt", "value": "b"}]}',
        '{"other": 1}', "no json", None]
    raw = spark.createDataFrame(list(enumerate(lines)), "id int, json string")
    found = collections.defaultdict(list)
    for r in chat.json_turns(raw, "id", "json").orderBy("id", "position").collect():
        found[r["id"]].append((r["role"], r["text"]))
    assert dict(found) == {i: [("user", "a"), ("assistant", "b")] for i in range(4)}
    with pytest.raises(ValueError):
        chat.canonical_turns(spark.createDataFrame([(1, 2)], "id int, unknown int"), "id")


def test_quality_is_learned_without_negatives(spark):
    rng = np.random.default_rng(9)
    good = [". ".join(prose(rng, 12).capitalize() for _ in range(8)) for _ in range(900)]
    junk = ["spam " * 60 if i % 2 else "".join(f"{w}%%% " for w in prose(rng, 50).split()) for i in range(300)]
    shapes = lambda texts: np.array([quality.text_shape(t.encode()) for t in texts])
    model = quality.fit_quality(shapes(good[:400]), shapes(good[400:700] + junk[:100]))
    assert 0.6 < model.prior < 0.9
    assert (model.score(shapes(good[700:])) >= 0.3).mean() > 0.95 and (model.score(shapes(junk[100:])) < 0.3).mean() > 0.95
    scores = [r["score"] for r in quality.score_quality(docs_of(spark, ODD), model).collect()]
    assert len(scores) == len(ODD) and all(0 <= s <= 1 for s in scores)
    assert quality.score_quality(docs_of(spark, []), model).count() == 0


def test_scores_do_not_depend_on_how_rows_are_dealt(spark):
    rng = np.random.default_rng(12)
    docs = docs_of(spark, [prose(rng, 40) for _ in range(60)] + ODD[:4])
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    scores = []
    for parts in (1, 7):
        found = likelihood.document_likelihood(docs.repartition(parts), F.col("doc_id") % 7 == 2, vocabulary).collect()
        scores.append({r["doc_id"]: r["score"] for r in found})
    assert set(scores[0]) == set(scores[1]) == set(range(64))
    assert all(math.isclose(scores[0][i], scores[1][i], rel_tol=1e-6) for i in scores[0])


def test_class_prior_counts_all_documents(spark):
    """Rare among the sampled rows or not, every unlabelled document weighs alike."""
    rng = np.random.default_rng(9)
    good = [". ".join(prose(rng, 12).capitalize() for _ in range(8)) for _ in range(900)]
    junk = ["spam " * int(n) if n % 2 else "".join(f"{w}%%% " for w in prose(rng, 50).split()) for n in rng.integers(20, 80, 600)]
    shapes = quality.document_shapes(docs_of(spark, good + junk)).cache()
    labels = spark.createDataFrame([(i, 1) for i in range(300)], "doc_id long, quality int")
    model = quality.quality_model(shapes, labels, sample=250)
    assert 0.5 < model.prior < 0.75
    scores = {r["doc_id"]: r["score"] for r in quality.score_shapes(shapes, model).collect()}
    assert np.mean([scores[i] >= 0.3 for i in range(300, 900)]) > 0.95 and np.mean([scores[i] < 0.3 for i in range(900, 1500)]) > 0.95
    assert quality.quality_model(shapes.limit(0), labels).prior == 0.5
