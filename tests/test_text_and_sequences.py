from lakeworks.functions.text import ENGLISH_STOP_WORDS
from lakeworks.plans import reviews as rv
from lakeworks.plans import sequences as sq
from lakeworks.sources.tables import SCHEMAS

import numpy as np


def _reviews(spark, texts):
    rows = [(i, 1, 30, "t", text, 5, 1, "Dresses") for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMAS["reviews"])


def test_tokens_split_on_unicode_blanks_and_strip_punctuation(spark):
    # made-up review text with a no-break space and Spanish punctuation
    df = _reviews(spark, ["¡Hola! mundo,  ¿qué tal? ... \"ÉL\" dijo: “sí”", None])
    toks = [r.token for r in rv.tokens_frame(df).filter("review_id = 0").orderBy("position").collect()]
    assert toks == ["Hola", "Mundo", "Qué", "Tal", "Él", "Dijo", "Sí"]
    report = {r.review_id: r for r in rv.token_report_frame(df).collect()}
    assert set(report) == {0} and report[0].n_tokens == 7 and report[0].n_types == 7


def test_word_frequencies_count_repeats(spark):
    df = _reviews(spark, ["a a b A", "!!!"])
    got = {(r.review_id, r.token): r.n for r in rv.word_frequencies_frame(df).collect()}
    assert got == {(0, "A"): 3, (0, "B"): 1}
    report = {r.review_id: (r.n_tokens, r.n_types) for r in rv.token_report_frame(df).collect()}
    assert report[1] == (0, 0)


def test_clean_text_and_stopwords(spark):
    df = _reviews(spark, ["I LOVE this dress!!! #summer café-style, they're their best", "ok"])
    clean = {r.review_id: r.clean_text for r in rv.clean_text_frame(df).collect()}
    assert clean[0] == "love this dress #summer style they their best" and clean[1] == ""
    nostop = {r.review_id: r.clean_text for r in rv.stopwords_frame(df).collect()}
    assert nostop[0] == "love dress #summer style best"
    assert len(ENGLISH_STOP_WORDS) == 179


def test_tfidf_rows_are_unit_length_and_idf_matches(spark):
    texts = ["apple banana apple", "banana cherry", "cherry durian", "apple cherry fig"]
    docs = spark.createDataFrame(list(enumerate(texts)), "review_id long, clean_text string")
    w = rv.tfidf_frame(docs, max_terms=1000).collect()
    norms = {}
    for r in w:
        norms[r.review_id] = norms.get(r.review_id, 0.0) + r.weight ** 2
    assert all(abs(v - 1.0) < 1e-12 for v in norms.values())
    # apple: df 2 of N=4, tf 2 in doc 0; banana df 2, tf 1 (cherry has df 3 > N/2 and is dropped)
    idf = np.log(5 / 3) + 1
    x = np.array([2 * idf, 1 * idf])
    doc0 = {r.term: r.weight for r in w if r.review_id == 0}
    assert set(doc0) == {"apple", "banana"} and abs(doc0["apple"] - x[0] / np.linalg.norm(x)) < 1e-12


def test_lsa_singular_values_match_numpy(spark):
    rng = np.random.default_rng(5)
    rows = []
    for d in range(30):
        for t in rng.choice(12, size=4, replace=False):
            rows.append((d, f"t{t:02d}", float(rng.random())))
    df = spark.createDataFrame(rows, "review_id long, term string, weight double")
    s, terms, V = rv.svd_topics(df, k=5)
    A = np.zeros((30, len(terms)))
    for d, t, v in rows:
        A[d, terms.index(t)] = v
    want = np.linalg.svd(A, compute_uv=False)[:5]
    assert np.allclose(s, want, rtol=1e-8)
    rows_out = rv.topic_term_rows(s, terms, V, n=3)
    assert len(rows_out) == 15 and all(rows_out[i][4] >= rows_out[i + 1][4] for i in range(2))


def _records(spark, recs):
    return spark.createDataFrame(recs, SCHEMAS["fasta_records"])


def test_fasta_parse_and_translate(spark):
    recs = [("X1.1", ">X1.1 [gene=S] [protein=spike] [location=1..12]", "atgT\nTTTAA\nNNNGC\n"),
            ("X1.1", ">X1.1 [gene=S] [protein=spike] [location=1..12]", "atgT\nTTTAA\nNNNGC\n"),
            ("P2.1", ">P2.1 spike glycoprotein [Some virus]", "MFVF\nLVLL"),
            ("X3.2", ">X3.2 [protein=orf]", "ATGTGA")]
    parsed = {r.seq_id: r for r in sq.parse_frame(_records(spark, recs)).collect()}
    assert len(parsed) == 3
    x = parsed["X1.1"]
    assert x.gene == "S" and x.kind == "nucleotide" and x.sequence == "ATGTTTTAANNNGC" and x.length == 14
    assert x.description == "[gene=S] [protein=spike] [location=1..12]"
    assert parsed["P2.1"].kind == "protein" and parsed["P2.1"].gene is None
    assert parsed["P2.1"].description == "spike glycoprotein [Some virus]"
    prot = {r.seq_id: r for r in sq.translate_frame(sq.parse_frame(_records(spark, recs))).collect()}
    assert prot["X1.1"].protein == "MF*X" and prot["X3.2"].protein == "M*" and "P2.1" not in prot
    rna = {r.seq_id: r.rna for r in sq.transcribe_frame(sq.parse_frame(_records(spark, recs))).collect()}
    assert rna["X1.1"] == "AUGUUUUAANNNGC"


def test_codon_table_is_standard():
    table = sq.codon_table()
    assert len(table) == 64 and table["ATG"] == "M" and table["TGG"] == "W"
    assert {c for c, a in table.items() if a == "*"} == {"TAA", "TAG", "TGA"}


def test_regions_and_tag_selection(spark):
    prot = spark.createDataFrame([("a", "ABCDEFGHIJ", 10), ("b", "ABC", 3)], "seq_id string, protein string, length int")
    got = {r.seq_id: r.region for r in sq.regions_frame(prot, 2, 5).collect()}
    assert got == {"a": "CDE"}
