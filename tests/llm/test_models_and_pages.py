"""The piece codec, token counts, language model, page texts and fixity audit."""

import itertools
import os
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F

from tillwise.llm import html_text, katz, sentencepiece_codec, token_counts, warc

TEXTS = [None, "", " ", "  two  spaces ", "line\nbreak\ttab", "ﬁne ＡＢＣ é 한국어 🏽", "\x00\x01", "a" * 3000, "▁ x▁y"]


@pytest.fixture(scope="module")
def model():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


def test_ids_equal_the_library_and_spans_cover_the_text(model):
    codec = sentencepiece_codec.Codec(model)
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    for text in TEXTS:
        got = codec.encode(text)
        assert got.ids.tolist() == library.encode(text or "", add_bos=True, add_eos=True)
        assert codec.decode(got.ids) == library.decode(got.ids.tolist())
        assert (got.begins[1:] == got.ends[:-1]).all() and got.ends[-1] == len((text or "").encode())


def test_character_map_equals_the_library_normaliser(model):
    normaliser = sentencepiece.SentencePieceNormalizer(
        rule_name="nmt_nfkc", remove_extra_whitespaces=False, add_dummy_prefix=False)
    spec = dict(dict(sentencepiece_codec._fields(normaliser.serialized_model_proto())))[3]
    codec = sentencepiece_codec.Codec(model)
    codec.characters = sentencepiece_codec.CharacterMap(dict(sentencepiece_codec._fields(spec))[2])
    codec.add_prefix = False
    for text in TEXTS[1:]:
        assert codec.normalise(text)[0] == normaliser.normalize(text).replace(" ", "▁")
    assert codec.normalise("ﬁx")[1].tolist() == [0, 0, 3, 4]


def test_shared_prefixes_give_the_best_segmentations():
    scores = {"a": -2.0, "b": -2.0, "ab": -3.0, "abc": -9.0, "bc": -2.5, "c": -3.0}

    def best(word):
        options = []
        for cuts in itertools.product([0, 1], repeat=len(word) - 1):
            ends = [i + 1 for i, c in enumerate(cuts) if c] + [len(word)]
            parts = [word[a:b] for a, b in zip([0, *ends], ends)]
            if all(p in scores for p in parts):
                options.append((sum(scores[p] for p in parts), -len(parts)))
        return -max(options)[1]

    words = ["".join(w) for n in range(1, 6) for w in itertools.product("abc", repeat=n)]
    assert token_counts.count_words(words, scores) == {w: best(w) for w in words}


def test_token_counts_follow_the_corpus(spark, model):
    """Piece scores are the shares in the model's own segmentation; its counts come out nearly the same."""
    rng = np.random.default_rng(3)
    vocabulary = ["the", "of", "Unbelievable", "counting", "tokenisation", "x9q", "é한", "antidisestablishment"]
    texts = [t for t in TEXTS if "▁" not in (t or "")] + [" ".join(rng.choice(vocabulary, 30)) for _ in range(40)]
    docs = spark.createDataFrame([(i % 45, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, n long")
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    own = [[library.encode(w) for w in (t or "").split()] for t in texts]
    used = Counter(i for t in own for w in t for i in w)
    ordinary = [i for i in range(len(library)) if not (library.is_control(i) or library.is_byte(i) or library.is_unknown(i))]
    total = sum(used.get(i, 0.5) for i in ordinary)
    assert token_counts.piece_scores(docs, model) == pytest.approx(
        {library.id_to_piece(i): np.log(used.get(i, 0.5) / total) for i in ordinary})

    got = token_counts.count_tokens(docs, model).collect()
    assert sorted((r["doc_id"], r["n_words"]) for r in got) == sorted((i % 45, len((t or "").split())) for i, t in enumerate(texts))
    assert sum(r["n_tokens"] for r in got) == pytest.approx(sum(len(w) for t in own for w in t), rel=0.03)
    assert token_counts.count_tokens(docs.limit(0), model).count() == 0


@pytest.mark.parametrize("order, held_share", [(2, katz.HELD_SHARE), (2, 0.01), (3, katz.HELD_SHARE), (3, 1.0), (4, 0.01)])
def test_language_model_equals_a_plain_one(spark, monkeypatch, order, held_share):
    """Whether runs are held by the tasks or looked up, scores are those of the whole model."""
    monkeypatch.setattr(katz, "HELD_SHARE", held_share)
    rng = np.random.default_rng(2)
    texts = [" ".join(f"w{int(x)}" for x in rng.zipf(1.6, 40) % 50) for _ in range(60)] + [None, "", "new words"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    training = [katz.tokens(t) for i, t in enumerate(texts) if not katz.is_held_out(i)]
    counts = Counter(w for t in training for w in t)
    total = sum(counts.values())
    ratios = katz.good_turing(Counter(counts.values()))
    free = sum(n * (1 - ratios.get(n, 1)) for n in counts.values()) / total
    own = {(w,): n * ratios.get(n, 1) / total for w, n in counts.items()}
    weight = {}
    assert sum(own.values()) + free == pytest.approx(1)
    for length in range(2, order + 1):
        runs = Counter(tuple(t[i:i + length]) for t in ([None, *t] for t in training) for i in range(len(t) - length + 1))
        ratios = katz.good_turing(Counter(runs.values()))
        after = {}
        for r in runs:
            after.setdefault(r[:-1], []).append(r)
        for context, seen in after.items():
            times = sum(runs[r] for r in seen)
            times += sum(runs[r] * ratios.get(runs[r], 1) for r in seen) / times > 1 - 1e-9
            own |= {r: runs[r] * ratios.get(runs[r], 1) / times for r in seen}
            weight[context] = (1 - sum(own[r] for r in seen)) / (1 - sum(own[r[1:]] for r in seen))

    def probability(run):
        if run in own or len(run) == 1:
            return own.get(run, free)
        return weight.get(run[:-1], 1) * probability(run[1:])

    for context in weight:
        assert sum(probability((*context, w)) for w in [*counts, "unseen"]) == pytest.approx(1)
    got = katz.score(docs, *katz.fit(docs, order)).collect()
    assert len(got) == len(texts)
    for r in got:
        words = katz.tokens(texts[r.doc_id])
        base = sum(np.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in words)
        assert r.base_score == pytest.approx(base) and r.n_tokens == len(words) and r.train_tokens == total
        assert r.n_known == sum(w in counts for w in words)
        history = [None, *words]
        plain = sum(np.log10(probability(tuple(history[max(0, i - order + 1):i + 1]))) for i in range(1, len(history)))
        assert r.score == pytest.approx(plain, rel=1e-5)


def test_pairs_of_rare_words_count(spark):
    """Words with less than a millionth of the tokens form pairs too."""
    training = [i for i in range(100) if not katz.is_held_out(i)][:46]
    held_out = [i for i in range(100) if katz.is_held_out(i)][:2]
    texts = ["common " * 50_000] * 44 + ["rare pair"] * 2 + ["rare pair", "pair rare"]
    docs = spark.createDataFrame([*zip(training + held_out, texts)], "doc_id long, text string")
    got = {r.doc_id: r.score for r in katz.score(docs, *katz.fit(docs)).collect()}
    assert got[held_out[0]] > got[held_out[1]] + 1


def test_no_training_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert katz.score(docs, *katz.fit(docs)).count() == 0


def test_article_text_survives_broken_markup(spark):
    """Small made-up pages."""
    article = ('<html><head><title>no</title><script>"<p>no</p>"</script></head><body><div class="ad">no'
               '<article><h1>A &amp; B</h1><p><b>one<br>two <i>th</i>ree<p>four<div class="comments">no</div>'
               '</article><footer>no</footer>')
    plain = [f"<div>Site name</div><ul><li>Home</li></ul><p>Story {i}</p><p>Contact</p>" for i in range(3)]
    pages = [(1, "http://a.org/x", article), (2, None, None), (3, "http://a.org/x", "")] + [
        (10 + i, f"http://b.org/s/{i}", p) for i, p in enumerate(plain)]
    got = {r.page_id: r.text for r in html_text.extract_text(
        spark.createDataFrame(pages, "page_id long, url string, html string").coalesce(1)).collect()}
    assert got == {1: "A & B one two three four", 2: "", 3: "", 10: "Story 0", 11: "Story 1", 12: "Story 2"}


def test_comments_are_no_articles_and_lines_beside_an_article_are_compared(spark):
    """Small made-up pages."""
    comments = '<ol><li class="comment"><article>Nice</article></li></ol><article class="comment">Me too</article>'
    pages = [(i, f"http://a.org/{i}", f"<div>Site name</div><div><p>Story {i}</p></div>{comments}") for i in range(2)]
    pages += [(i, f"http://b.org/{i}", f"<div>Site name</div><p>Summary {i}</p><article><p>Quoted<p>Story {i}</article>")
              for i in range(2, 4)]
    got = {r.page_id: r.text for r in html_text.extract_text(
        spark.createDataFrame(pages, "page_id long, url string, html string").coalesce(1)).collect()}
    assert got == {0: "Story 0", 1: "Story 1", 2: "Summary 2 Quoted Story 2", 3: "Summary 3 Quoted Story 3"}


def test_copies_and_range_edges_keep_no_template(spark):
    """Small made-up pages: many copies at one URL and at others, on one host that spreads over all tasks."""
    page = "<div>Site name</div><p>Story {}</p><div>Contact</div>".format
    pages = [(i, "http://a.org/same", page("same")) for i in range(60)]
    pages += [(100 + i, f"http://a.org/t{i:03}", page("copied")) for i in range(60)]
    pages += [(200 + i, f"http://a.org/u{i:03}", page(i)) for i in range(60)]
    pages += [(300 + i, "http://b.org/", page("alone")) for i in range(3)]
    got = {r.page_id: r.text for r in html_text.extract_text(
        spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert got == {**{i: "Story same" for i in range(60)}, **{100 + i: "Story copied" for i in range(60)},
                   **{200 + i: f"Story {i}" for i in range(60)},
                   **{300 + i: "Site name Story alone Contact" for i in range(3)}}


def test_shared_lines_are_a_longest_common_subsequence():
    def longest(a, b):
        table = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                table[i + 1][j + 1] = table[i][j] + 1 if x == y else max(table[i][j + 1], table[i + 1][j])
        return table[-1][-1]

    rng = np.random.default_rng(4)
    for _ in range(200):
        a, b = ([str(x) for x in rng.integers(0, 4, rng.integers(0, 9))] for _ in range(2))
        assert len(html_text.shared_lines(a, b)) == longest(a, b)


def test_audit_finds_each_kind_of_damage(spark):
    """Deliberately damaged copies of made-up pages."""
    pages = spark.createDataFrame([(i, f"u{i}", "body" * (i % 5)) for i in range(3000)] + [(7, None, None)],
                                  "page_id long, url string, html string")
    ours = warc.archive_records(pages)
    assert warc.audit(ours, ours).count() == 0
    damaged = pages.withColumn("html", F.when(F.col("page_id").isin(4, 2048), F.lit("BODYBODYBODYBODY"))
                               .otherwise(F.col("html"))).filter("page_id <> 2999")
    found = {(r.page_id, r.status) for r in warc.audit(ours, warc.archive_records(damaged)).collect()
             if r.status != "moved"}
    assert found == {(4, "changed"), (2048, "changed"), (2999, "missing")}


@pytest.mark.parametrize("html, lines", [
    ('<article><h2 id="related-work">Related work</h2><p>x</article>', ["Related work", "x"]),
    ('<article><p class="notice">ad<p>Real text<p>more</article>', ["Real text", "more"]),
    ("<article>foo<img>bar <ruby>x<rt>y</rt></ruby>z <my-tag>a</my-tag>b</article>", ["foobar xyz ab"]),
    ("<html><head><title>t</title><p>body text", ["body text"]),
    ("<ul><li>a<ul><li>b</ul>c<li>d</ul><table><tr><td>e<td>f<tr><td>g</table>", list("abcdefg")),
    ('<article><b>x<p>y</b>z</p><div class="share">tell</div></article>', ["x", "yz"]),
    ('<p>Text</p><div id="comments"><p>Nice</p></div>', ["Text"]),
])
def test_lines_of_valid_pages_without_end_tags(html, lines):
    assert [text for text, _ in html_text.page_lines(html)] == lines
