"""The whole document pipeline on small tables; all texts and credentials are made up for the test."""

import os

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from vigil.llm import packing, secrets


def test_every_stage_takes_effect_and_clean_documents_stay(spark, work_dir):
    rng = np.random.default_rng(21)
    prose = lambda n: " ".join(f"w{i}" for i in rng.integers(0, 3_000, n))
    texts = {i: prose(80) for i in range(300)}
    toxic = set(range(300, 380))
    texts |= {i: f"{prose(30)} vile{i % 5} vile{(i + 1) % 5} {prose(30)}" for i in toxic}
    item = prose(40) + ". " + prose(12)
    texts |= {400: texts[7], 401: texts[8] + " end", 402: f"{prose(50)} {item} {prose(50)}",
              403: f"{prose(20)} password = abcdefghijkl12 see https://example.org/a {prose(20)}", 404: None, 405: ""}
    rows = [(i, t, "en", "web", len(t or "")) for i, t in texts.items()]
    tables = {
        "documents": spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long"),
        "labels": spark.createDataFrame([(i, 1, int(i in toxic)) for i in range(380)], "doc_id long, quality int, toxic int"),
        "benchmark": spark.createDataFrame([(1, item)], "item_id long, text string"),
    }
    for name, table in tables.items():
        table.write.parquet(f"{work_dir}/{name}.parquet")
    pieces = corpus_pipeline.run(spark, work_dir).collect()
    kept = {r["doc_id"] for r in pieces}
    assert not kept & toxic and 402 not in kept
    assert len(kept & {7, 400}) == len(kept & {8, 401}) == 1
    assert kept >= set(texts) - toxic - {7, 8, 400, 401, 402}
    encode = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")).encode
    masked = secrets.redact(texts[403])
    assert "abcdefghijkl12" not in masked and "https://example.org/a" in masked
    for doc_id, text in ((403, masked), (404, ""), (3, texts[3])):
        own = [r for r in pieces if r["doc_id"] == doc_id]
        expected = [*encode(text, add_special_tokens=False).ids, packing.END_ID]
        assert sum(r["length"] for r in own) == own[0]["doc_tokens"] == len(expected)
        assert [token for r in sorted(own, key=lambda r: r["start"]) for token in r["ids"]] == expected
