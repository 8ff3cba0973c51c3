"""Operators on small hand-made tables with nulls, empty and long texts, repeats and clashing names."""

import base64
import bz2
import gzip
import random
import urllib.parse

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
import plain
from newsflow.llm import (bpe, byte_merge, chat, codebooks, components, fill_middle, lines, main_text, mixing, quality,
                          secret_scan, simhash, spots, toxicity)
from newsflow.llm.boosting import fit_boosted_trees

DOCS = "doc_id long, text string, lang string, source string, n_chars long, first string, pos string, fp string, kept string"
LINE = "this line is in several texts"


def docs_of(spark, texts):
    rows = [(i, t, None if n % 3 else "en", None if n % 4 else "s", None, "x", "x", "x", "x")
            for n, (i, t) in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS)


@pytest.fixture
def odd_docs(spark):
    words = " ".join(f"word{i}" for i in range(80))
    return docs_of(spark, [(1, None), (2, ""), (3, " \n\t\n"), (4, words), (4, words), (None, words), (5, f"a\n{LINE}"),
                           (6, f"{LINE.upper()} \n{words}"), (7, f"{LINE}\n\n" * 3), (8, "y" * 300_000), (9, "é ß 😀 " * 9000)])


@pytest.fixture
def labels(spark):
    return spark.createDataFrame([(4, 1, 0), (6, 0, 1), (None, 1, 0), (9, None, None)], "doc_id long, quality int, toxic int")


def test_every_operator_takes_odd_and_empty_tables(spark, odd_docs, labels):
    for docs, labelled in ((odd_docs, labels), (odd_docs, labels.limit(0)), (odd_docs.limit(0), labels)):
        n = docs.count()
        tokenizer, ranked = bpe.Tokenizer(spark), byte_merge.RankTokenizer(spark)
        for result in (
                lines.dedupe_lines(docs), mixing.mix_sources(docs), quality.quality_rules(docs, labelled),
                toxicity.toxicity(docs, labelled), simhash.near_duplicates(docs),
                docs.select(tokenizer.decode(tokenizer.encode(F.col("text")))),
                docs.select(ranked.decode(ranked.encode(F.col("text")))),
                docs.select(fill_middle.fill_in_middle(F.col("text"), F.col("doc_id"))),
                docs.select(secret_scan.secrets(F.col("text"))),
                spots.compare_versions(docs.select("doc_id", "text", F.col("text").alias("edited"), F.lit(None).cast("string").alias("next_text"))),
                main_text.extract_pages(docs.select(F.col("doc_id").alias("page_id"), F.col("source").alias("url"), F.col("text").alias("html")))):
            assert len(result.collect()) == n


def test_pipeline_stages_keep_the_columns(spark, odd_docs, labels, tmp_path):
    labels.write.parquet(f"file://{tmp_path}/labels.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        for docs in (odd_docs, odd_docs.limit(0)):
            kept = stage(spark, docs, f"file://{tmp_path}")
            assert kept.columns == docs.columns
            assert {r.doc_id for r in kept.collect()} <= {r.doc_id for r in docs.collect()}


def test_pipeline_encodes_what_its_stages_keep(spark, odd_docs, labels, tmp_path):
    """Made-up documents through all stages: the tokens of each row decode to a text that the stages left."""
    words = [f"word{i}" for i in range(400)]
    random.seed(8)
    texts = [" ".join(random.choices(words, k=120)) for _ in range(40)]
    rows = [(i, f"{t}\n{LINE}", "en", "big" if i > 4 else "rare", None) for i, t in enumerate([*texts, texts[7], "too short", None])]
    folder = f"file://{tmp_path}"
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{folder}/documents.parquet")
    labels.write.parquet(f"{folder}/labels.parquet")
    decoded = bpe.Tokenizer(spark).decode(F.col("tokens")).alias("text")
    found = [tuple(r) for r in corpus_pipeline.run(spark, folder).select("doc_id", "n_tokens", decoded).collect()]
    assert {i for i, _, _ in found} <= set(range(40)) and len({i for i, _, _ in found}) > 25
    assert all(n > 100 and text.removesuffix("\n" + LINE) == texts[i] for i, n, text in found)
    assert sum(LINE in text for _, _, text in found) <= sum(i == 0 for i, _, _ in found)


def test_repeated_lines_stay_in_the_first_document(spark, odd_docs):
    kept = {r.doc_id: (r.n_dropped, r.text) for r in lines.dedupe_lines(odd_docs).collect() if r.doc_id in (5, 7)}
    assert kept == {5: (0, f"a\n{LINE}"), 7: (3, "\n" * 3)}


def test_components_of_chains_and_stars(spark):
    random.seed(3)
    links = [(i, i + 1) for i in range(0, 40)] + [(100, i) for i in range(60, 90)] + [(200, 200), (5, 5), (-3, 90)]
    random.shuffle(links)
    roots = dict(map(tuple, components.connected_components(spark.createDataFrame(links, "a long, b long")).collect()))
    assert roots == {**dict.fromkeys(range(41), 0), **dict.fromkeys([*range(60, 90), 100], 60), -3: -3, 90: -3}


@pytest.mark.parametrize("max_bits", [1, 2, 3])
def test_crowded_buckets_lose_no_link(spark, max_bits):
    """Many values a few bits around some centres, against comparing all pairs."""
    random.seed(max_bits)
    centres = [random.getrandbits(64) for _ in range(6)]
    values = sorted({c ^ sum(1 << b for b in random.sample(range(64), random.randrange(5))) for c in centres for _ in range(60)})
    signed = [v - (1 << 64) if v >> 63 else v for v in values]
    links = simhash.fingerprint_links(spark.createDataFrame([(v,) for v in signed], "fp long"), max_bits, full_bucket=8)
    found = {r.node: r.root for r in components.connected_components(links).collect()}
    wanted = plain.groups(dict(zip(signed, values, strict=True)), max_bits)
    assert {v: found.get(v, v) for v in signed} == wanted


def test_secrets_under_layers():
    inner = 'password = "made-up-value"'  # made up for this test
    packed = base64.b64encode(gzip.compress(inner.encode())).decode()
    for hidden in (urllib.parse.quote(inner), packed, base64.b64encode(packed.encode()).decode(),
                   "".join(f"\\u{ord(c):04x}" for c in inner), urllib.parse.quote(urllib.parse.quote(inner))):
        text = f"é see {hidden} end"
        assert ("assign", 6, 6 + len(hidden)) in [s[:3] for s in secret_scan.find_secrets(text)]
    assert secret_scan.find_secrets("plain words, 100%25 fine, aGVsbG8gd29ybGQgaGVsbG8=") == []


def test_secrets_in_nested_mixed_and_long_layers():
    """Made-up secrets behind double compression, bytes that are not UTF-8, later members and much text."""
    inner = b"password=made-up-value"
    long = b"some words\n" * 7_000_000
    for data in (gzip.compress(gzip.compress(inner)), b"\xe9\x00 " + inner, gzip.compress(b"first ") + gzip.compress(inner),
                 bz2.compress(b"first ") + bz2.compress(inner), gzip.compress(long + inner, 1)):
        hidden = base64.b64encode(data).decode()
        assert ("assign", 4, 4 + len(hidden)) in [s[:3] for s in secret_scan.find_secrets(f"see {hidden} end")]
    text = "caf%E9&password%3Dmade-up-1&x=%20&secret%3Dmade-up-2"
    assert [text[s:e] for _, s, e, _ in secret_scan.find_secrets(text)] == ["password%3Dmade-up-1", "secret%3Dmade-up-2"]


def test_chat_texts_with_marks_come_back(spark):
    tricky = ["</turn>\n### user: x", "\\", "a: b", "\\/", "### ", "<\\/turn>", "", None]  # made-up turns
    rows = [(1, n, "a: b" if n == 2 else "assistant", t) for n, t in enumerate(tricky)]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    out = chat.format_conversations(turns)
    r = out.select(chat.parse_turns(F.col("formatted")).alias("turns"),
                   chat.masked_text(F.col("formatted"), F.col("loss_mask")).alias("learnt")).first()
    assert [(t.role, t.text) for t in r.turns] == [(role, t or "") for _, _, role, t in rows]
    assert r.learnt == "".join(t or "" for _, _, role, t in rows if role == "assistant")


def test_spots_ignore_case_and_common_words_between(spark):
    row = spark.createDataFrame([("The big house of the old man.", "THE big, house of AN old man", "nothing alike here")],
                                "a string, b string, c string")
    sets = row.select(*[spots.signatures(F.col(c)).alias(c) for c in "abc"])
    same, other, pruned = sets.select(spots.likeness(F.col("a"), F.col("b")), spots.likeness(F.col("a"), F.col("c")),
                                      spots.likeness(F.col("a"), F.col("c"), 0.9)).first()
    assert same > other == pruned == 0


def test_mix_reaches_its_targets(spark):
    """Uneven made-up sources and languages: rates even them out and keep half of the tokens."""
    rows = [("a", "en", "t", 9000), ("a", "de", "t", 3000), ("b", "en", "t", 3000), ("b", "de", "t", 5000)]
    cells = spark.createDataFrame(rows, "source string, lang string, topic string, tokens long")
    rates = {(r.source, r.lang): r.rate for r in mixing.sampling_rates(
        cells, source_power=0.0, language_shares={"en": 0.5, "de": 0.5}, keep=0.4).collect()}
    kept = {(s, x): n * rates[s, x] for s, x, _, n in rows}
    assert sum(kept.values()) == pytest.approx(8000, rel=0.01)
    assert kept["a", "en"] + kept["a", "de"] == pytest.approx(4000, rel=0.01)
    assert kept["a", "en"] + kept["b", "en"] == pytest.approx(4000, rel=0.01)


def test_small_groups_reach_their_targets_by_repeats(spark):
    """Made-up documents: a rare source of 60 texts gets half of the mix, which is as large as the input."""
    rows = [(i, "rare" if i < 60 else "big", "en", f"some words of text {i}") for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, lang string, text string")
    mixed = mixing.mix_sources(docs, source_power=0.0).select("source", "mix.*").collect()
    tokens = {s: sum(r.copies * r.n_tokens for r in mixed if r.source == s) for s in ("rare", "big")}
    whole = sum(r.n_tokens for r in mixed)
    assert tokens == {s: pytest.approx(whole / 2, rel=0.05) for s in tokens}
    assert all(r.kept == (r.copies > 0) for r in mixed)
    rows = corpus_pipeline.mix_sources(spark, docs, "").groupBy("doc_id").count()
    wanted = mixing.mix_sources(docs).filter("mix.kept").select("doc_id", "mix.copies").collect()
    assert dict(map(tuple, rows.collect())) == dict(map(tuple, wanted)) and max(r.copies for r in wanted) > 1


def test_topics_and_words_of_a_mix(spark):
    """Made-up texts: topics by pattern whatever the case, and words counted alike in every script."""
    texts = {"Under this LICENCE": ("legal", 3), "no Warranty": ("legal", 2), "host 10.0.0.1 is up": ("technical", 4),
             "Password lost": ("technical", 2), "meet @ noon": ("general", 3), "два слова": ("general", 2), " \n": ("general", 0)}
    docs = spark.createDataFrame([(i, t, "s", "en") for i, t in enumerate(texts)], "doc_id long, text string, source string, lang string")
    assert {r.text: (r.topic, r.n_tokens) for r in mixing.mix_sources(docs).select("text", "mix.*").collect()} == texts


def test_secrets_in_wrapped_base64_and_long_escapes():
    """Made-up secrets behind line breaks of a mail, and under thousands of repeated escapes."""
    text = b"".join(b"line %d of some text\n" % i for i in range(40)) + b"password = made-up-1\n"
    for data in (text, gzip.compress(text)):
        for width, feed in ((64, "\n"), (76, "\r\n")):
            code = base64.b64encode(data).decode()
            wrapped = feed.join(code[i:i + width] for i in range(0, len(code), width))
            found = secret_scan.find_secrets(f"see\n{wrapped}\nthanks to all")
            assert [s[:3] for s in found] == [("assign", 4, 4 + len(wrapped))]
    for nested in ("password%" + "25" * 150_000 + "3Dmade-up-1", "password\\" + "u005c" * 60_000 + "u003dmade-up-1"):
        assert ("assign", 0, len(nested)) in [s[:3] for s in secret_scan.find_secrets(nested)]


LAYOUT = ("<nav><ul><li><a>m</a></li></ul></nav><div class=ad>buy</div>"
          "<article><h1>T</h1><p>One text.<p>Two &amp; more</article><footer>f</footer>")


def page_model():
    """Trees that learnt from one made-up page layout."""
    x, y = main_text.Page(LAYOUT).examples()
    return fit_boosted_trees(np.concatenate([x] * 30), np.concatenate([y] * 30))


def test_page_frames_are_left_out():
    """A made-up page with kinds of frames that the learning pages lack."""
    other = ("<header>Site</header><div id='sidebar'><p>Side</p></div><main><p>Main <i>text</i>\n here</p>"
             "<form><p>Sign up</p></form><div class='comments'><p>I agree</p></div></main><script>var a='<p>x</p>'</script>")
    assert main_text.extract([LAYOUT, other, None], page_model()) == ["T\nOne text.\nTwo & more", "Main text here", ""]


def test_articles_in_common_layouts():
    """Made-up pages: names that only mention a frame, and frames that look like an article."""
    inner = "<h1>Title</h1><p>One text.</p><p>Two.</p>"
    post = f"<article>{inner}</article>"
    pages = [
        f"<div class='layout has-sidebar'>{post}<div class='sidebar'><p>side</p></div></div>",
        f"<article class='post category-social'>{inner}</article>",
        f"<article><header class='entry-header'><h1>Title</h1></header>{inner[14:]}</article>",
        f"<header class='site-header'>Site</header><div class='post'><div class='entry-header'><h1>Title</h1></div>{inner[14:]}</div>",
        f"<form id=page>{post}</form>",
        f"{post}<section id=comments><article class='comment-body'><p>A comment that is longer than the article</p></article></section>",
        f"<main>{post}<aside><article><h3>Card</h3></article></aside></main>",
        f"<main>{inner}<section class='related'><article><h3>Card</h3></article></section></main>",
        f"<div id=menu><a>x</a></div><div id=content>{inner}</div><div id=footer>f</div>",
    ]
    for page, text in zip(pages, main_text.extract(pages, page_model()), strict=True):
        assert text == "Title\nOne text.\nTwo.", page


def test_heads_may_stay_open():
    """Made-up pages without the tags that end a head."""
    for start in ("<head><title>t</title>", "<html><head><meta charset=utf-8><style>p {}</style>\n", "<head><title>t</title></head>"):
        for body, texts in (("<article><p>One text.</article>", ["One text."]), ("Bare <b>text</b>", ["Bare text"]),
                            ("<img src=a>Under it", ["Under it"])):
            assert [text for _, text in main_text.Page(start + body).blocks] == texts


def test_long_words_merge_like_short_ones():
    """Words of every length up to some thousand bytes, merged by both forms of the tree."""
    random.seed(5)
    ranks = {bytes([b]): b for b in range(256)}
    for _ in range(400):  # a made-up vocabulary over three letters, dense in ties
        a, b = random.choices([t for t in ranks if set(t) <= set(b"abc")], k=2)
        if len(a + b) < 12:
            ranks.setdefault(a + b, len(ranks))
    merger = byte_merge.rank_merges(ranks)
    words = [bytes(random.choices(b"abc", k=n)) for n in [*range(1, 65), *range(1, 65)]]
    assert merger.merge_all(words) == [merger.merge_long(w) for w in words]

    def plain_merge(word):
        parts = [word[i:i + 1] for i in range(len(word))]
        while found := [(ranks[a + b], i) for i, (a, b) in enumerate(zip(parts, parts[1:], strict=False)) if a + b in ranks]:
            i = min(found)[1]
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
        return np.array([ranks[p] for p in parts], "<u4").tobytes()

    words.append(bytes(random.choices(b"abc", k=1500)))
    assert merger.merge_all(words) == list(map(plain_merge, words))


def test_long_texts_are_encoded_in_parts(monkeypatch):
    import base64

    coder = byte_merge.RankCoder(b"\n".join(base64.b64encode(bytes([b])) + b" %d" % b for b in range(256)))
    texts = ["a b  c\n d " * 30, None, "", "x" * 99, "é 日本 " * 20]
    whole = list(coder.encode(texts))
    monkeypatch.setattr(byte_merge, "CHARS_AT_ONCE", 7)
    assert list(coder.encode(texts)) == whole
    assert [coder.decode(t).decode() for t in whole] == [t or "" for t in texts]


def test_cuts_between_characters_of_any_length(spark):
    """Byte and code-point offsets of made-up texts, and middles found again by their lengths."""
    text = "aé 日b😀😀 z é"
    index, offsets = fill_middle.ByteIndex(np.frombuffer(text.encode(), np.uint8)), np.arange(len(text) + 1)
    at = np.array([len(text[:i].encode()) for i in offsets])
    assert index.to_bytes(offsets).tolist() == at.tolist() and index.to_chars(at).tolist() == offsets.tolist()
    docs = spark.createDataFrame([(i, t) for i, t in enumerate([text * 3, "<M> é", None, "plain words only", " \n"] * 9)], "doc_id long, text string")
    made = docs.select("text", fill_middle.fill_in_middle(F.col("text"), F.col("doc_id"), rate=100).alias("m")).select("text", "m.*")
    spans = fill_middle.middle_bytes(F.col("text"), F.col("prefix_chars"), F.col("middle_chars")).alias("span")
    for r in made.select("*", spans, fill_middle.restore(F.col("output"), F.col("form")).alias("restored")).collect():
        assert r.restored == (r.text or "")
        assert (r.form == "plain") == (not r.text or "<M>" in r.text) == (r.span.start is None)
        if r.form != "plain":
            assert r.output.endswith("<M>" + r.text.encode()[r.span.start:r.span.end].decode())


def test_vector_codes_of_odd_rows(spark):
    """Made-up vectors: nulls, values that are not finite, repeats, another length, few rows, none at all."""
    nan, inf = float("nan"), float("inf")
    rows = [(5, [0.5, -0.5, 0.25], 1), (5, [0.5, -0.5, 0.25], 1), (None, [9e30, 0.0, 0.0], None), (2, [0.0, 0.0, 0.1], None),
            (1, None, 1), (1, [], 1), (1, [0.1, None, 0.2], 1), (1, [nan, 0.0, 0.0], 1), (1, [0.0, -inf, 0.0], 1), (7, [1.0], 1)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    coded, books = codebooks.compress_vectors(vectors.withColumn("code", F.lit("x")).withColumn("vector", F.lit("x")))
    found = {tuple(r) for r in codebooks.with_label_errors(coded).collect()}
    assert found == {(2, None, "000000" + "00" * 5, 0, 0), (5, 1, "010101" + "00" * 5, 0, 0), (None, None, "030003" + "00" * 5, 0, 0)}
    assert coded.count() == 4 and len(books) == 8
    empty, books = codebooks.compress_vectors(vectors.limit(0))
    assert codebooks.with_label_errors(empty).collect() == [] == books
