import random
import re
from collections import Counter

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

import corpus_pipeline
from lakeworks.llm import html_text, language, mixing, quality_rules, quality_votes, samples, tokens, toxicity

ENGLISH = "the house and the garden are where they were when we left them there this morning".split()
GERMAN = "das haus und der garten sind noch da wo wir sie heute morgen zurück gelassen haben".split()


def sentences(words, n, size=30):
    random.seed(n)
    return [" ".join(random.choice(words) for _ in range(size)) for _ in range(n)]


def test_tokens_equal_the_library_and_decode_to_the_text(odd_documents, tokenizer_dir):
    with open(f"{tokenizer_dir}/{tokens.RANK_FILE}", "rb") as file:
        plain = tokens.encoding(file.read())
    ranks = tokens.share_ranks(odd_documents.sparkSession)
    rows = (odd_documents.select("text", tokens.encode(F.col("text"), ranks).alias("ids"))
            .withColumn("decoded", tokens.decode(F.col("ids"), ranks)).collect())
    for row in rows:
        assert row.ids == plain.encode_ordinary(row.text or "")
        assert bytes(row.decoded) == (row.text or "").encode()
    found = tokens.token_digests(odd_documents)
    assert found.count() == odd_documents.count()
    assert found.where("doc_id = 0").first().n_tokens == 0


def test_cut_texts_encode_like_whole_ones(tokenizer_dir):
    with open(f"{tokenizer_dir}/{tokens.RANK_FILE}", "rb") as file:
        lines = file.read()
    plain = tokens.encoding(lines)
    random.seed(1)
    bits = [" ", "  ", "\n", " \n", "a", "b's", "'s", "12", "é", "!?", "\xa0", "\x1c", "　", "word"]
    for _ in range(1000):
        text = "".join(random.choice(bits) for _ in range(random.randint(0, 60)))
        assert [i for part, _ in tokens.parts(text, 5) for i in plain.encode_ordinary(part)] == plain.encode_ordinary(text)
    blanks = "a" + " " * 1_500_000 + "b"
    assert tokens.decoded(tokens.token_ids(blanks, lines), lines) == blanks.encode()


def brute_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    often = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)),
            len(covered))


def test_text_counts_match_brute_force(documents, odd_documents):
    random.seed(4)
    texts = ["".join(random.choice(["a", "b", "ß", "#", " ", " ", "\n", "\t", "\xa0", "😀"]) for _ in range(n))
             for n in range(120)] + [r.text for r in odd_documents.collect()]
    rows = {r.doc_id: r for r in quality_rules.judge(documents(texts)).collect()}
    for i, text in enumerate(texts):
        r, n = rows[i], brute_counts(text)
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == n, repr(text)[:200]
        assert r.base_failed == (n[0] < 50 or 100 * n[4] > 50 * n[0])


def test_rules_reject_junk_and_keep_prose(documents):
    words = [f"word{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(300)]
    prose = " ".join(words)
    texts = [prose, prose.upper(), " ".join(w + "###" for w in words), " ".join(w + "!!" for w in words), None]
    rows = {r.doc_id: r.kept for r in quality_rules.judge(documents(texts)).collect()}
    assert rows == {0: True, 1: False, 2: False, 3: False, 4: False}


def test_languages_of_whole_and_mixed_texts(documents):
    docs = documents(sentences(ENGLISH, 40) + sentences(GERMAN, 40), lang=["en"] * 40 + ["de"] * 40)
    model = language.learn_languages(docs)
    english, german = sentences(ENGLISH, 41)[-1], sentences(GERMAN, 42)[-1]
    texts = [english + ". " + german, german, None, "", "12 !?", "слово", "x" * 2_000_000, (english + " ") * 9000]
    rows = language.label_languages(documents(texts).withColumn("language", F.lit(1)), model).orderBy("doc_id").collect()
    spans = rows[0].language.spans
    assert [s.lang for s in spans] == ["en", "de"]
    assert texts[0][spans[0].start:spans[0].end] == english and texts[0][spans[1].start:spans[1].end] == german
    assert [r.language.lang for r in rows[1:5]] == ["de", "und", "und", "und"]
    assert rows[5].language.lang in ("de", "en") and rows[7].language.lang == "en"
    kept = language.in_known_language(docs.unionByName(documents([None, "?"])))
    assert kept.count() == 80 and kept.columns == docs.columns


def test_texts_in_three_languages_stay(documents):
    dutch = "het huis en de tuin zijn nog waar wij ze vanmorgen hebben achtergelaten toen".split()
    docs = documents([x for words in (ENGLISH, GERMAN, dutch) for x in sentences(words, 40)],
                     lang=["en"] * 40 + ["de"] * 40 + ["nl"] * 40)
    notice = documents([". ".join(sentences(words, 41)[-1] for words in (ENGLISH, GERMAN, dutch))], lang=[None])
    assert language.in_known_language(docs.union(notice)).count() == 121


def brute_path(scores, penalty):
    total = scores[0].astype(float)
    back = []
    for row in scores[1:]:
        moves = total[:, None] - penalty * (1 - np.eye(len(total)))
        back.append(moves.argmax(axis=0))
        total = row + moves.max(axis=0)
    path = [int(total.argmax())]
    for step in reversed(back):
        path.append(int(step[path[-1]]))
    return path[::-1]


def test_viterbi_matches_the_plain_recursion():
    random = np.random.default_rng(2)
    scores = [random.normal(0, 4, (n, 3)).astype(np.float32) for n in (90, 40, 40, 7, 1)]
    for x, path in zip(scores, language.best_paths(scores, 5.0)):
        assert path.tolist() == brute_path(x, 5.0)


def test_without_labels_nothing_is_known(documents):
    docs = documents(["some text", None])
    unlabelled = docs.withColumns({"quality": F.lit(None).cast("int"), "toxic": F.lit(None).cast("int"),
                                   "lang": F.lit(None).cast("string")})
    assert language.learn_languages(unlabelled).languages == []
    assert [r.text for r in language.in_known_language(unlabelled).collect()] == ["some text"]
    for score in (quality_votes.quality_score(F.col("text"), quality_votes.learn_quality(docs, unlabelled), docs.sparkSession),
                  toxicity.toxicity_score(F.col("text"), toxicity.learn_toxicity(docs, unlabelled), docs.sparkSession)):
        assert [r[0] for r in docs.select(score).collect()] == [0.5, 0.5]


def test_labelled_sample_is_bounded_and_takes_the_largest_label(spark, documents):
    docs = documents([f"text {i}" for i in range(4000)])
    labels = spark.range(4000).selectExpr("id AS doc_id", "cast(id % 2 AS int) AS quality")
    labels = labels.unionByName(spark.createDataFrame([(0, 1), (9999, 1), (3, None)], labels.schema))
    found = {r.doc_id: r for r in samples.labelled_sample(docs, labels, "quality", 10 ** 6).collect()}
    assert len(found) == 4000 and found[0].quality == 1 and found[2].quality == 0 and found[3].text == "text 3"
    some = samples.labelled_sample(docs, labels, "quality", 200).groupBy("quality").count().collect()
    assert len(some) == 2 and all(130 < r["count"] < 270 for r in some)


def test_scores_follow_the_label_shares_of_all_rows(documents):
    """Made-up labels that do not depend on the text: any sample must give about their overall share."""
    docs = documents(["same words in every text"] * 4000)
    labels = docs.selectExpr("doc_id", "cast(doc_id % 10 = 0 AS int) AS toxic", "cast(doc_id % 10 > 0 AS int) AS quality")
    machine = toxicity.learn_toxicity(docs, labels, per_label=200)
    assert abs(machine.scores([np.empty(0, np.uint64)])[0] - 0.1) < 0.03
    model = quality_votes.learn_quality(docs, labels, per_label=200)
    terms = np.array([quality_votes.text_terms(b"same words in every text")])
    assert abs(quality_votes.vote(terms, model, neighbours=len(model.labels))[0] - 0.9) < 0.03


def test_classifiers_on_held_out_rows(spark, medium):
    from lakeworks.sources.tables import read_table
    labels = read_table(spark, medium, "labels")
    for job, label, least in ((quality_votes.neighbour_quality, "quality", 0.97), (toxicity.document_toxicity, "toxic", 0.9)):
        found = job(spark, medium).where("held_out").join(labels, "doc_id")
        assert found.agg(F.avg((F.col("predicted") == F.col(label)).cast("int"))).first()[0] >= least
    found = language.document_languages(spark, medium).where("held_out").join(
        read_table(spark, medium, "documents").select("doc_id", "lang"), "doc_id")
    assert found.agg(F.avg((F.col("lang_pred") == F.col("lang")).cast("int"))).first()[0] >= 0.98


def test_pairs_of_terms_can_decide():
    """Made-up rows: neither of two terms alone is toxic, both together are."""
    random = np.random.default_rng(1)
    rows, labels = [], []
    for i in range(1200):
        both = i % 3 == 0
        terms = {1, 2} if both else {1 + i % 2}
        rows.append(np.sort(np.array([*terms, *random.integers(100, 160, 5)], np.uint64)))
        labels.append(float(both))
    labels = np.array(labels)
    machine = toxicity.fit_machine(rows, labels)
    assert ((machine.scores(rows) > 0.5) == (labels > 0)).mean() > 0.98


def test_a_term_that_is_neutral_alone_counts_in_a_pair():
    """Made-up rows: term 2 is as common in toxic as in clean rows, but makes the milder insult 1 toxic."""
    def made_up(seed):
        random, rows = np.random.default_rng(seed), []
        for i in range(3000):
            terms = {3} if i < 150 else {1, 2} if i < 210 else {1} if i < 510 else {2} if i < 1310 else set()
            rows.append(np.sort(np.array([*terms, *random.integers(100, 2000, 30)], np.uint64)))
        return rows
    machine = toxicity.fit_machine(made_up(1), (np.arange(3000) < 210).astype(float))
    found = machine.scores(made_up(2)) >= toxicity.TOXIC
    assert found[150:210].all() and not found[210:1310].any()


PAGE = """<head><title>T</title></head><body><header class="site"><a href=x>Home</a></header>
<div class="sidebar"><p>Side, text, here.</p></div><article><header><h1>Title &amp; more</h1></header>
<section><p>One,   two&nbsp;three.<p>See <a href="x">here</a> <img alt="x<3" src='a>b'>done a < b.</section>
<div class='share-buttons'>Share me</div><form>Name <input></form><script>if (a<b) "</p>"</script></article>
<section id=comments><p>Great, great, great, post, I love it, so much</p></section><footer>f</footer>"""


def test_page_text():
    assert html_text.main_text(PAGE) == "Title & more\nOne, two three.\nSee here done a < b."
    assert html_text.main_text(None) == html_text.main_text("") == html_text.main_text("<nav>x</nav>") == ""
    assert html_text.main_text("plain text") == "plain text"


def test_text_beside_the_best_container_stays():
    body = "<p>" + "Word, word, word and more. " * 9 + "</p>"
    page = (f"<div><h1>Title</h1><div>{body * 3}</div><ul><li>First point</ul><p>The end.</p>"
            "<p><a href=x>Next page</a></p><ul><li><a href=x>One</a><li><a href=y>Two</a></ul></div>")
    lines = html_text.main_text(page).split("\n")
    assert [lines[0], *lines[4:]] == ["Title", "First point", "The end."]


def test_quoted_attributes_of_any_length_are_not_text():
    for n in (1, 5000):
        markup = "<p class='share'>Hidden, hidden, hidden.</p>" * n
        assert html_text.main_text(f'<article><div data-more="{markup}" id=a><p>Shown.</p></div></article>') == "Shown."


def test_broken_pages_take_linear_time():
    for text in ('<a "<a" ' * 50000, "<a '\"<" * 50000, "<div>" * 50000 + "t", "<a" * 50000, '<a "<' * 50000, "<!--" * 50000, "<b>" * 50000 + "</i>" * 50000):
        html_text.main_text(text)


def test_shortages_go_to_siblings_first():
    capacity = {("a", "x"): 10, ("a", "y"): 1000, ("b", "z"): 1000}
    found = mixing.share_budget(capacity, {}, 400)
    assert found == {("a", "x"): 10, ("a", "y"): 190, ("b", "z"): 200}
    found = mixing.share_budget({("a", "x"): 10, ("a", "y"): 20, ("b", "z"): 1000}, {("b",): 1.0}, 400)
    assert found == {("a", "x"): 10, ("a", "y"): 20, ("b", "z"): 370}
    assert sum(mixing.share_budget(capacity, {}, 1e9).values()) == 2010


def test_leaves_take_whole_epochs_and_a_prefix(spark):
    docs = spark.createDataFrame([(i, "d", "en" if i % 4 else None, "s", i % 7) for i in range(2000)],
                                 "doc_id long, domain string, lang string, source string, n_tokens long")
    rows = mixing.select_mix(docs, weights={("d", None): 2.0, ("d", "en"): 1.0}, budget=4000, max_epochs=3).collect()
    for lang, share in ((None, 4000 * 2 / 3), ("en", 4000 / 3)):
        leaf = [r for r in rows if r.lang == lang]
        total = sum(i % 7 for i in range(2000) if (i % 4 == 0) == (lang is None))
        used = Counter(r.epoch for r in leaf for _ in range(r.n_tokens))
        assert share <= sum(used.values()) < share + 7
        assert all(used[e] == total for e in range(int(share // total)))
        assert len({(r.doc_id, r.epoch) for r in leaf}) == len(leaf)


def test_mixing_odd_documents(odd_documents, documents):
    assert {r.doc_id for r in mixing.mixed_rows(odd_documents).collect()} <= set(range(11))
    assert mixing.mixed_rows(documents([])).count() == 0


def test_pipeline_stages_pass_documents_on(spark, small):
    from lakeworks.sources.tables import read_table
    docs = read_table(spark, small, "documents")
    columns, before = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:3]:
        docs = stage(spark, docs, small)
        assert docs.columns == columns and 0 < docs.count() <= before, name
    assert corpus_pipeline.run(spark, small).where("size(token_ids) > 0").count() > 0


PROSE = "<p>" + "The river rose in the night, and by morning, the fields were under water. " * 4 + "</p>"


def page_text(body):
    from lakeworks.llm.html_text import main_text
    return main_text(f"<html><body>{body}</body></html>")


@pytest.mark.parametrize("around", [
    '<div class="has-sidebar">{}</div>', '<div class="layout no-sidebar">{}</div>', '<article class="post comments-open">{}</article>',
    '<form action="page.aspx"><input type="hidden"><div>{}</div></form>', '<div id="search-page"><main>{}</main></div>'])
def test_wrappers_keep_their_article(around):
    extra = '<div class="sidebar"><p>Other stories, of all kinds</p></div><div class="comments"><p>Nice one, thanks</p></div>'
    text = page_text(around.format("<h1>Flood</h1>" + PROSE * 3 + extra))
    assert text.startswith("Flood\nThe river") and text.count("The river") == 12
    assert "Other stories" not in text and "Nice one" not in text


def test_linked_sources_belong_to_an_article():
    links = "<ul><li><a href='a'>Gauge data</a></li><li><a href='b'>Weather office</a></li></ul>"
    text = page_text(f"<article>{PROSE}{links}</article><form><p>Write to us</p></form>")
    assert text.endswith("Gauge data\nWeather office")
    assert "Gauge" not in page_text(f"<article>{PROSE}<div class='related'>{links}</div></article>")


def test_three_hundred_languages(documents):
    # made-up languages of a few words each
    rng = random.Random(8)
    words = [["".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=7)) for _ in range(4)] for _ in range(300)]
    docs = documents([" ".join(w * 3) for w in words], lang=[f"l{i:03}" for i in range(300)])
    found = language.label_languages(docs, language.learn_languages(docs)).selectExpr("lang", "language.*").collect()
    assert [r[0] for r in found] == [r[1] for r in found]


def test_unsure_predictions_score_lower(documents):
    docs = documents(sentences(ENGLISH, 20) + sentences(GERMAN, 20), lang=["en"] * 20 + ["de"] * 20)
    model = language.learn_languages(docs)
    (_, sure, _), (_, unsure, _) = language.identify([" ".join(ENGLISH), "haus garden xyzzy the noch plugh morgen"], model)
    assert sure > 0.9 > unsure > 0


def test_repeats_of_a_very_long_text(documents):
    rng = np.random.default_rng(2)
    words = [f"{w:x}" for w in rng.permutation(1_000_000)] + ["a", "b", "c"] * 2
    counted = quality_rules.with_text_counts(documents([" ".join(words)]))
    assert counted.first().n_repeat_words == 6
