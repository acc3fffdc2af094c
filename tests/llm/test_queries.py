"""The registered text queries and the corpus pipeline, as they are called, on small made-up tables."""

import hashlib
import os
import re
import struct

import pytest
import sentencepiece

import corpus_pipeline
from wakeline.llm import queries

PASSAGE = " ".join(f"word{i}" for i in range(15))
TEXTS = [
    "Write to ann@mail.example.com or 10.0.0.7, card 4111 1111 1111 1111.", None, "", " \t\n", f"first {PASSAGE} end", f"second {PASSAGE} other end",
    'password = "abcdefgh12345" and 0123456789abcdef', "🙂 é 日本 +1 (555) 010-9999", "same text here again", "same  text here\nagain", "long " * 3000,
]
ROWS = [(i, t, [None, "en", "de"][i % 3], [None, "web", "news", "web"][i % 4], None if i == 3 else len(t or "")) for i, t in enumerate(TEXTS)]
DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"
PER_DOCUMENT = {
    queries.document_tokens: ["doc_id", "n_bytes", "n_tokens", "over_limit"],
    queries.source_mixture: ["doc_id", "size", "source_size", "target", "taken"],
    queries.toxicity_scores: ["doc_id", "held_out", "score", "predicted"],
    queries.near_copies: ["doc_id", "fingerprint", "component_id"],
    queries.encoded_pieces: ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
    queries.exact_copy_groups: ["doc_id", "keep_id", "group_size", "kept", "text_sha256"],
    queries.personal_data_spans: ["doc_id", "n_email", "n_ip", "n_card", "n_phone", "base_sha256", "spans"],
    queries.secret_spans: ["doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans"],
    queries.repeated_passages_removed: ["doc_id", "n_words", "n_removed", "kept_sha256"],
    queries.tamper_evidence: ["doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified"],
}
OTHERS = {
    queries.similar_embeddings: ["query_id", "rank", "vec_id", "score"],
    queries.best_matches: ["query_id", "rank", "vec_id", "score"],
    queries.source_divergence_audit: ["lang", "source", "part", "item", "value", "rank"],
}


def _sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def _write(spark, folder, documents, labels, vectors):
    spark.createDataFrame(documents, DOCUMENTS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame(vectors, "vec_id long, embedding array<float>, label int").write.parquet(f"{folder}/embeddings.parquet")
    return str(folder)


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    labels = [(i, 1, int(i == 6)) for i in range(0, 11, 2)] + [(99, None, None)]
    vectors = [(i, [float(i % 7), 1.0, -0.5 * i], 0) for i in range(60)]
    return _write(spark, tmp_path_factory.mktemp("small"), ROWS, labels, vectors)


@pytest.fixture(scope="module")
def nothing(spark, tmp_path_factory):
    return _write(spark, tmp_path_factory.mktemp("none"), [], [], [])


@pytest.mark.parametrize("query", PER_DOCUMENT, ids=lambda q: q.__name__)
def test_one_row_per_document(spark, tables, nothing, query):
    got = query(spark, tables)
    assert got.columns[: len(PER_DOCUMENT[query])] == PER_DOCUMENT[query]
    assert sorted(r.doc_id for r in got.collect()) == list(range(len(TEXTS)))
    assert query(spark, nothing).count() == 0


@pytest.mark.parametrize("query", OTHERS, ids=lambda q: q.__name__)
def test_other_queries(spark, tables, nothing, query):
    got = query(spark, tables)
    assert got.columns == OTHERS[query] and got.count() > 0
    assert query(spark, nothing).count() == 0


def test_digests_equal_plain_ones(spark, tables):
    library = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    for row in queries.encoded_pieces(spark, tables).collect():
        ids = library.encode(TEXTS[row.doc_id] or "", add_bos=True, add_eos=True)
        assert row.ids_sha256 == hashlib.sha256(struct.pack(f"<{len(ids)}I", *ids)).hexdigest() and row.decoded_sha256 == _sha(library.decode(ids))
    for row in queries.secret_spans(spark, tables).collect():
        text = TEXTS[row.doc_id] or ""
        assign = re.finditer(r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", text)
        found = [(m.start(), 0, "assign", m.end()) for m in assign if len(m[1]) >= 12]
        found += [(m.start(), 1, "access", m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 18]
        found += [(m.start(), 2, "hex", m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16]
        assert row.base_sha256 == _sha(",".join(f"{kind}:{start}:{end}" for start, _, kind, end in sorted(found)))
    base = {r.doc_id: (r.n_email, r.n_ip, r.n_card, r.n_phone, r.base_sha256) for r in queries.personal_data_spans(spark, tables).collect()}
    assert base[0] == (1, 1, 1, 0, _sha("email:9:29,ip:33:41,card:48:67")) and base[7] == (0, 0, 0, 1, _sha("phone:7:24")) and base[1][4] == _sha("")
    removed = {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256) for r in queries.repeated_passages_removed(spark, tables).collect()}
    assert removed[4] == (17, 0, _sha(f"first {PASSAGE} end")) and removed[5] == (18, 15, _sha("second other end"))
    tokens = {r.doc_id: r for r in queries.document_tokens(spark, tables).collect()}
    assert tokens[10].over_limit and tokens[10].n_tokens == 3000 and not tokens[1].over_limit


def test_pipeline_runs_its_stages_in_order(spark, tables, nothing):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, tables)
        assert kept.columns == docs.columns
        docs = kept
    encoded = corpus_pipeline.run(spark, tables)
    ids = {r.doc_id for r in encoded.collect()}
    assert ids <= set(range(len(TEXTS))) and not {8, 9} <= ids  # two copies of one text
    assert corpus_pipeline.run(spark, nothing).count() == 0
