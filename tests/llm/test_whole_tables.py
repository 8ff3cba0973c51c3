"""Document jobs over whole tables against plain versions of the same rules."""

import os

import numpy as np
import pytest

import plain
from newsflow.llm import jobs


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_dir):
    return os.path.join(data_dir, request.param)


@pytest.fixture(scope="module")
def texts(spark, folder):
    return {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()}


def by_id(df):
    rows = [tuple(r) for r in df.collect()]
    assert len({r[0] for r in rows}) == len(rows)
    return {r[0]: r[1:] for r in rows}


def test_repeated_lines(spark, folder, texts):
    assert by_id(jobs.repeated_lines(spark, folder)) == plain.lines(texts.items())


def test_document_quality(spark, folder, texts):
    found = by_id(jobs.document_quality(spark, folder))
    assert found.keys() == texts.keys()
    for i, (*stats, failed, kept) in found.items():
        assert tuple(stats) == plain.statistics(texts[i])
        assert failed == (stats[0] < 50 or 100 * stats[4] > 50 * stats[0])
        assert not (failed and kept)


def test_encoded_documents(spark, folder, texts):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    wanted = {}
    for i, t in texts.items():
        ids = library.encode(t or "", add_special_tokens=False).ids
        wanted[i] = (len(ids), plain.sha(np.array(ids, "<u4").tobytes()),
                     plain.sha(library.decode(ids, skip_special_tokens=False)))
    assert by_id(jobs.encoded_documents(spark, folder)) == wanted


def test_similar_documents(spark, folder, texts):
    prints = {i: plain.simhash(t) for i, t in texts.items()}
    root = plain.groups(prints)
    assert by_id(jobs.similar_documents(spark, folder)) == {i: (f"{p:016x}", root[i]) for i, p in prints.items()}


def test_document_secrets(spark, folder, texts):
    found = by_id(jobs.document_secrets(spark, folder))
    for i, t in texts.items():
        spans = plain.secrets(t)
        kinds = [k for k, _, _ in spans]
        assert found[i][:4] == (*(kinds.count(k) for k in ("assign", "access", "hex")), plain.sha(plain.fold_spans(spans)))
        assert set(plain.fold_spans(spans).split(",")) <= set(found[i][4].split(","))


def test_every_document_is_judged(spark, folder, texts):
    toxic, mixed = jobs.toxic_documents(spark, folder).collect(), jobs.source_mix(spark, folder).collect()
    assert {r.doc_id for r in toxic} == {r.doc_id for r in mixed} == texts.keys()
    labels = {r.doc_id: r.toxic for r in spark.read.parquet(f"{folder}/labels.parquet").collect()}
    right = [r.is_toxic == bool(labels[r.doc_id]) for r in toxic if labels.get(r.doc_id) is not None]
    assert sum(right) / len(right) > 0.95


def test_rank_encoded_documents(spark, folder, texts):
    import base64

    import tiktoken

    from newsflow.llm import byte_merge

    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"), "rb") as f:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, f)}
    library = tiktoken.Encoding("ranks", pat_str=byte_merge.SPLIT, mergeable_ranks=ranks, special_tokens={})
    wanted = {}
    for i, t in texts.items():
        ids = library.encode_ordinary(t or "")
        wanted[i] = (len(ids), plain.sha(np.array(ids, "<u4").tobytes()), plain.sha(t or ""))
    assert by_id(jobs.rank_encoded_documents(spark, folder)) == wanted


def test_fill_in_middle_texts(spark, folder, texts):
    wanted = {i: (*rest, plain.sha(output), plain.sha(texts[i] or ""))
              for i in texts for *rest, output in [plain.middle(texts[i], i)]}
    assert by_id(jobs.fill_in_middle_texts(spark, folder)) == wanted
    assert {w[1] for w in wanted.values()} == {"plain", "psm", "spm"}


def test_vector_codes(spark, folder):
    rows = [tuple(r) for r in spark.read.parquet(f"{folder}/embeddings.parquet").select("vec_id", "embedding", "label").collect()]
    wanted, entries = plain.codes(rows)
    found = by_id(jobs.vector_codes(spark, folder))
    assert {i: r[:3] for i, r in found.items()} == wanted
    assert {r[3] for r in found.values()} == {plain.sha(entries)}
