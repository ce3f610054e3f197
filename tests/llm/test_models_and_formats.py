"""Trained models by held-out accuracy, formats by exact round trips."""

import itertools
import os

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from pairdiff.llm import chain_field, chat_examples, page_blocks, page_text, segmentation, toxicity, warc


def test_marginals_and_best_labels_match_all_labelings():
    pick = np.random.default_rng(1)
    scores, moves = pick.normal(-0.5, 2, 9), np.array([[0.9, 0.1], [0.3, 0.7]])
    starts = chain_field.first_of_each([4, 0, 5])
    exact = []
    for part in (scores[:4], scores[4:]):
        weights = {}
        for labels in itertools.product((0, 1), repeat=len(part)):
            before = (0, *labels[:-1])
            weights[labels] = np.prod([moves[a, b] * np.exp(s * b) for a, b, s in zip(before, labels, part)])
        exact += list(sum(w * np.array(x) for x, w in weights.items()) / sum(weights.values()))
        assert tuple(map(int, chain_field.viterbi(list(part), moves))) == max(weights, key=weights.get)
    assert np.allclose(chain_field.marginals(scores, starts, moves), exact)


@pytest.mark.parametrize("rows", [[], [("bad words", 1)] * 3, [("good words", 0)]])
def test_nothing_is_toxic_without_examples_of_both_kinds(spark, rows):
    with pytest.warns(UserWarning, match="nothing will count as toxic"):
        model = toxicity.train(rows)
    docs = spark.createDataFrame([(1, "bad words"), (2, None), (3, "")], "doc_id bigint, text string")
    assert toxicity.without_toxic(docs, model).count() == 3
    assert {(r.predicted, len(r.spans)) for r in toxicity.toxicity_scores(docs, model).collect()} == {(0, 0)}


def test_long_labelled_texts_make_room_for_short_ones(spark):
    docs = spark.createDataFrame([(i, "word " * (9000 if i < 40 else 3)) for i in range(50)], "doc_id bigint, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(50)], "doc_id bigint, toxic int")
    rows = toxicity.training_rows(docs, labels, F.lit(True), sample_docs=6)
    assert sorted(y for _, y in rows) == [0, 0, 0, 1, 1, 1]


def test_spans_after_a_letter_that_grows_in_lower_case(spark):
    # Made-up words stand for toxic ones.
    model = toxicity.Model({"=zorg": 60.0}, -30.0, np.full((2, 2), 0.5), np.array([-5.0, 10.0, 0.0]))
    docs = spark.createDataFrame([(1, "İstanbul has a Zorg here")], "doc_id bigint, text string")
    row = toxicity.toxicity_scores(docs, model).first()
    assert (row.predicted, [tuple(s) for s in row.spans]) == (1, [(15, 19)])


def test_many_unclosed_tags_are_text():
    blocks = page_blocks.page_blocks("<p>one</p>" + "<a " * 100_000 + "<!-- gone")
    assert [b.text for b in blocks] == ["one", " ".join(["<a"] * 100_000)]


def test_toxicity_on_held_out_labels(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    labels = {r.doc_id: r.toxic for r in spark.read.parquet(f"{folder}/labels.parquet").collect()}
    rows = [r for r in toxicity.document_toxicity(spark, folder).collect() if r.held_out and r.doc_id in labels]
    toxic = [r.predicted for r in rows if labels[r.doc_id]]
    clean = [r.predicted for r in rows if not labels[r.doc_id]]
    assert sum(toxic) > 0.8 * len(toxic) and sum(clean) < 0.02 * len(clean)
    assert all(0 <= r.score <= 1 for r in rows)


# Made up: a page whose article holds an advert and readers' comments.
PAGE = """<html><head><title>No</title><script>var a = "</p>";</script></head><body><nav><a href=/>Home</a></nav>
<div class="article"><h1>The &amp; story</h1><p>A first paragraph that is  long
enough to read.<p>And a second one.</p><div class="ad">Buy this cheap thing today.</div>
<div class="comments"><p>I liked it very much, thank you.</p></div></div><footer>&copy; all of us</footer>"""


def test_main_text_leaves_out_everything_around_it(spark):
    model = page_text.train(["A sentence that pages are filled with, long enough to count.", "A short one."])
    df = spark.createDataFrame([(1, "u", PAGE), (2, None, None), (3, "u", "")], "page_id bigint, url string, html string")
    got = {r.page_id: r.text for r in page_text.extract_text(df, model).collect()}
    assert got == {1: "The & story A first paragraph that is long enough to read. And a second one.", 2: "", 3: ""}


@pytest.mark.parametrize(
    ("html", "texts"),
    [
        ('<p>One <svg viewBox="0 0 1 1"/> two</p><p>Three</p>', ["One two", "Three"]),
        ("<div><svg><path d=M0></div><p>One</p><svg><style/><text>no</text></svg><p>Two</p>", ["One", "Two"]),
        ("<div><button>no</div><p>One</p>", ["One"]),
        ("<button>no<p>One<p>Two<button>no</button> three</p>", ["One", "Two three"]),
        ("<p><a href=/><svg><path></a> One</p><select><option>no<p>Two</p>", ["One", "Two"]),
        ("<button-group>One</button-group><select-menu>Two</select-menu><p>Three", ["OneTwo", "Three"]),
        ("<title-bar>One</title-bar><p>Two", ["One", "Two"]),
        ("<p>One <button><div>no</div><svg><title>no</title></svg>no</button> two<p>Three", ["One two", "Three"]),
        ("<p>One<template><p>no</p><hr>no</template> two<script>no</script >", ["One two"]),
    ],
)
def test_text_after_buttons_and_drawings_is_kept(html, texts):
    assert [b.text for b in page_blocks.page_blocks(html)] == texts


def test_archives_round_trip(spark, tmp_path):
    body = "<p>é " + "x" * 200
    rows = [(3, "http://a/ b", body), (1, None, body), (2, "u", "short"), (4, "u", "short"), (5, "u", None), (6, "u", body + "y")]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string")
    index = warc.write_bundles(warc.records(pages), str(tmp_path / "w"))
    got = {r.page_id: (r.record_type, r.refers_to, r.payload_bytes) for r in warc.read_bundles(index, str(tmp_path / "w")).collect()}
    assert got == {
        1: ("response", None, 206), 3: ("revisit", 1, 206), 2: ("response", None, 5),
        4: ("response", None, 5), 5: ("response", None, 0), 6: ("response", None, 207),
    }
    place = index.where("page_id = 6").first()
    headers, payload = warc.read_record(str(tmp_path / "w"), place.bundle, place.frame, place.offset, place.length)
    assert payload.decode() == body + "y" and headers["WARC-Record-ID"] == "<urn:page:6>"


# Made up: texts that contain the template's and tokenizers' control strings, escaped ones too.
TURNS = [
    (1, 0, "user", "<|end|> [INST] <\\|turn|> hi"), (1, 1, "assistant", "</s>one"), (1, 2, "user", None),
    (1, 3, "assistant", "<<s>two\\"), (1, 4, "user", "bye"), (2, 0, None, ""), (2, 0, None, ""),
]


def test_chat_examples_round_trip(spark):
    turns = spark.createDataFrame(TURNS, "conv_id bigint, turn bigint, role string, text string")
    examples = chat_examples.chat_examples(turns)
    assert {(r.conv_id, r.example) for r in examples.collect()} == {(1, 0), (1, 1), (1, 2), (2, 0)}
    got = {r.conv_id: r for r in chat_examples.read_back(examples).collect()}
    for conv in (1, 2):
        assert [tuple(t) for t in got[conv].turns] == [(r or "", t or "") for c, _, r, t in TURNS if c == conv]
    assert got[1].loss_text == "</s>one<<s>two\\" and got[2].loss_text == ""


def test_best_segmentations_match_all_segmentations():
    words = segmentation.Vocabulary(segmentation.read_model())

    def ways(text):
        if not text:
            yield 0.0, ()
        for k in range(1, min(len(text), words.longest) + 1):
            if (piece := words.pieces.get(text[:k])) is not None:
                for score, ids in ways(text[k:]):
                    yield score + piece[0], (piece[1], *ids)

    chunks = [" tokens", "  a", "naïve", "\n", "x" * 9, "\0the", "a\0\0b"]
    score, lead, _, _ = words.viterbi(chunks)
    for k, chunk in enumerate(chunks):
        best = sorted((s for s, _ in ways(chunk)), reverse=True)[:3]
        assert np.allclose([s for s, _ in words.nbest(chunk, 3)], best)
        assert np.isclose(score[k], best[0]) and (len(best) < 2 or np.isclose(lead[k], best[0] - best[1]))


@pytest.mark.parametrize("run", ["." * 3001, "_" * 3001, "=" * 5003, " " * 2003])
def test_long_runs_of_one_character_are_segmented(run):
    words = segmentation.Vocabulary(segmentation.read_model())
    (score,), (lead,), _, pieces = words.viterbi([run])
    ways = words.nbest(run, 3)
    assert len({ids for _, ids in ways}) == 3 and all(words.decode(ids) == run for _, ids in ways)
    assert ways[0][1] == tuple(pieces) and np.allclose([ways[0][0], ways[0][0] - ways[1][0]], [score, lead])


def test_segmentations_decode_to_the_text(spark):
    texts = [None, "", " ", "two  words\n\nand ▁ 日本 \U0001d11e", "w" * 5000, "a b " * 3000]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    words = segmentation.Vocabulary(segmentation.read_model())
    rows = segmentation.segment(df, segmentation.read_model(), n=3).collect()
    assert {r.doc_id for r in rows if r["rank"] == 1} == set(range(len(texts)))
    assert all(r.intact and words.decode(r.ids) == (texts[r.doc_id] or "") for r in rows)
    assert pa.array([r.score for r in rows if r.doc_id == 3]).to_pylist() == sorted((r.score for r in rows if r.doc_id == 3), reverse=True)
