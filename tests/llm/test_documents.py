"""Document jobs against plain versions, held-out labels and odd rows."""

import hashlib
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from sensorflow.llm import language, mixing, near_duplicates, secret_scan, toxicity
from sensorflow.llm.texts import hashed_words


def shingles(text):
    words = re.findall(r"[^\W_]+", (text or "").lower())
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_near_duplicates_equal_brute_force(spark, docs, rows, prose, folder, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK", 4)  # so that the copies need several blocks
    words = prose(9, 400).split()
    copies = [(100 + i, " ".join(words[:i * 3] + ["changed"] + words[i * 3 + 1 :]), "en", "a") for i in range(14)]
    table = docs.select("doc_id", "text", "lang", "source").union(spark.createDataFrame(copies, "doc_id long, text string, lang string, source string"))
    everything = [(r[0], shingles(r[1])) for r in [*rows, *copies]]
    n = len(everything)
    near = np.array([[i != j and len(a & b) >= 0.8 * len(a | b) > 0 for j, (_, b) in enumerate(everything)] for i, (_, a) in enumerate(everything)])
    reach = near | np.eye(n, dtype=bool)
    for _ in range(6):
        reach = reach @ reach
    first = [min((everything[j][0] is not None, everything[j][0] or 0) for j in np.flatnonzero(reach[i])) for i in range(n)]
    want = Counter((everything[i][0], f[1] if f[0] else None, int(near[i].sum())) for i, f in enumerate(first))
    got = near_duplicates.join_near_duplicates(table, folder)
    assert Counter((r.doc_id, r.class_id, r.n_links) for r in got.collect()) == want


def test_one_document_of_each_class_stays(docs, no_docs, folder):
    kept = near_duplicates.one_of_each(docs, folder)
    assert kept.columns == docs.columns
    ids = Counter(r.doc_id for r in kept.collect())
    assert ids == Counter([1, 2, 4, 5, 6, 7, 8, 9, None, None])
    assert near_duplicates.one_of_each(no_docs, folder + "-none").count() == 0


def test_language_of_held_out_documents(spark, small, docs, no_docs):
    got = language.document_languages(spark, small)
    known = spark.read.parquet(f"{small}/documents.parquet").select("doc_id", "lang")
    held = got.where("held_out").join(known, "doc_id").collect()
    assert held and all(zlib.crc32(str(r.doc_id).encode()) % 4 == 2 for r in held)
    assert sum(r.lang == r.lang_pred for r in held) >= 0.97 * len(held)
    model = language.fit_language_model(docs)
    found = {r.doc_id: r for r in language.identify_languages(docs, model).collect()}
    assert {found[i].lang_pred for i in (4, 5, 6)} == {"und"} and found[2].lang_pred == "en"
    assert all(0 <= r.score <= 1 for r in found.values())
    assert language.fit_language_model(no_docs) is None
    assert {r.lang_pred for r in language.identify_languages(docs, None).collect()} == {"und"}


@pytest.fixture(scope="module")
def labelled(spark, prose):
    """Made-up labels: `grey` and `gull` are harmless alone and toxic together."""
    texts = [(i, prose(i, 30) + " grey" * (i % 2) + " gull" * (i // 2 % 2), int(i % 4 == 3)) for i in range(800)]
    return spark.createDataFrame(texts, "doc_id long, text string, toxic int")


def test_toxicity_learns_pairs_of_terms(spark, labelled, docs, no_docs, prose):
    model = toxicity.fit_toxicity(labelled)
    tests = [(k, prose(9_000 + k, 30) + end) for k, end in enumerate(("", " grey", " gull", " grey gull", " Gull, said a GREY"))]
    scores = [r.score for r in toxicity.score_toxicity(spark.createDataFrame(tests, "doc_id long, text string"), model, "doc_id").orderBy("doc_id").collect()]
    assert max(scores[:3]) < 0.5 and min(scores[3:]) > 0.7
    odd = toxicity.score_toxicity(docs, model, *docs.columns, name="other").collect()
    assert len(odd) == docs.count() and all(0 <= r.other <= 1 for r in odd)
    assert toxicity.fit_toxicity(labelled.limit(0)) is None
    assert toxicity.score_toxicity(no_docs, None, "doc_id").count() == 0


def test_toxicity_learns_pairs_whose_terms_tell_nothing_alone(spark, prose):
    """Made-up labels: an insult explains most toxic documents; thirty hold `grey` and `gull` together, each of which is in hundreds of others."""
    rng = np.random.default_rng(5)
    rows = []
    for i in range(6_000):
        insult, word = rng.random() < 0.08, rng.choice([" grey", " gull", ""], p=[0.1, 0.1, 0.8])
        text = prose(i, 12) + (" blockhead" if insult else "") + (" grey gull" if i < 30 else word)
        rows.append((i, text, int(insult or i < 30)))
    share = np.mean([t for *_, t in rows])
    for word in ("grey", "gull"):
        toxic = [t for _, text, t in rows if word in text]
        assert (sum(toxic) - len(toxic) * share) ** 2 / (len(toxic) * share * (1 - share)) < toxicity.LEAST_GAIN
    model = toxicity.fit_toxicity(spark.createDataFrame(rows, "doc_id long, text string, toxic int"))
    tests = [(k, prose(9_000 + k, 12) + end) for k, end in enumerate(("", " grey", " gull", " grey gull", " blockhead"))]
    scores = [r.score for r in toxicity.score_toxicity(spark.createDataFrame(tests, "doc_id long, text string"), model, "doc_id").orderBy("doc_id").collect()]
    assert max(scores[:3]) < 0.5 and min(scores[3:]) > 0.7


def test_toxicity_of_held_out_documents(spark, small):
    base = small.replace("sf0.001", "sf0.1")
    got = toxicity.document_toxicity(spark, base).join(spark.read.parquet(f"{base}/labels.parquet"), "doc_id").where("held_out").collect()
    toxic = [r.predicted for r in got if r.toxic]
    assert sum(toxic) >= 0.75 * len(toxic)
    assert sum(r.predicted for r in got if r.toxic == 0) <= 0.01 * len(got)


def test_secrets(spark, prose, docs, no_docs):
    """All credentials here are made up."""
    rng = np.random.default_rng(3)
    alphabet = list("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/")
    texts = [f"{prose(i, 20)} {''.join(rng.choice(alphabet, 44))} threewordsinarowwithoutspaces" for i in range(200)]
    texts += ["é token = 'abc123' Secret:xy password:token:abcdef", "AKIA" + "Q7" * 8 + " AKIAQ7", "0f" * 12 + " 0f0f"]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    limits = secret_scan.random_limits(table)
    found = {r.doc_id: r for r in secret_scan.find_secrets(table, limits).collect()}
    assert [found[i].spans for i in (200, 201, 202)] == ["assign:2:17", "access:0:20", "hex:0:24"]
    assert sum(found[i].n_random == 1 for i in range(200)) >= 150 and max(r.n_random for r in found.values()) == 1
    assert secret_scan.redact_secrets(table, limits).where("doc_id = 200").first().text == "é [SECRET]' Secret:xy password:token:abcdef"
    assert secret_scan.without_secrets(docs).where("text is null").count() == 2
    assert secret_scan.random_limits(no_docs).max() == 0


def test_a_lone_random_secret_is_found(spark, prose):
    """The key is made up."""
    key = "q7Zk+R2mXw9/TbV4hNc8LsYd0GfJ3uPaE6oHi5KxQ1Wv"
    table = spark.createDataFrame([(i, prose(i, 50) + f" {key} " * (i == 7) + prose(i, 50)) for i in range(20)], "doc_id long, text string")
    found = secret_scan.find_secrets(table, secret_scan.random_limits(table)).where("n_random > 0").collect()
    start = len(prose(7, 50)) + 1
    assert [(r.doc_id, r.spans) for r in found] == [(7, f"random:{start}:{start + 44}")]
    assert not secret_scan.without_secrets(table).where(F.col("text").contains(key)).count()


def test_ordinary_names_are_no_secrets(spark, prose):
    names = [
        "org/wiki/History_of_the_Roman_Empire", "AbstractSingletonProxyFactoryBean", "123e4567-e89b-12d3-a456-426614174000", "README_final-Version3_draft",
        "usr/local/lib/python3/site-packages/numpy", "blog/2024/05/17/how-to-bake-bread-at-home", "MAX_CONNECTION_RETRY_COUNT", "getElementsByClassNameAndTagName",
        "src/main/java/org/apache/commons/lang3/StringUtils", "HttpServletRequestWrapperFactory", "NSLocalizedStringFromTableInBundle", "internationalization", "1234567890123456",
    ]
    for texts in ([f"{prose(i, 60)} {name} {prose(i + 50, 60)}" for i, name in enumerate(names)], [prose(1, 200) + " " + names[0], prose(2, 200)]):
        table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
        found = secret_scan.find_secrets(table, secret_scan.random_limits(table))
        assert [r.spans for r in found.where("n_random > 0").collect()] == []


def plain_known_secrets(text):
    """Spans of the known forms, one pattern after the other over the whole text."""
    forms = (
        ("assign", r"""(?:[Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]|[Tt][Oo][Kk][Ee][Nn]|[Aa][Pp][Ii]_?[Kk][Ee][Yy])["']?[ ]*[:=][ ]*["']?([A-Za-z0-9+/_.=-]+)""", 6),
        ("access", r"(AKIA[A-Z0-9]+)", 20), ("hex", r"([0-9a-f]+)", 24),
    )
    spans = [(m.start(), k, f"{name}:{m.start()}:{m.end()}") for k, (name, form, least) in enumerate(forms) for m in re.finditer(form, text or "") if len(m[1]) >= least]
    return [s for *_, s in sorted(spans)]


def test_known_secrets_equal_plain_patterns(spark, odd, small):
    for base in (odd, small):
        texts = Counter(r.text for r in spark.read.parquet(f"{base}/documents.parquet").select("text").collect())
        got = Counter(r.base_sha256 for r in secret_scan.document_secrets(spark, base).collect())
        want = Counter()
        for text, times in texts.items():
            want[hashlib.sha256(",".join(plain_known_secrets(text)).encode()).hexdigest()] += times
        assert got == want


def test_mixture_meets_its_targets(spark, prose, docs, no_docs, folder):
    table = spark.createDataFrame([(i, prose(i, 40), "en" if i % 4 else "fr", "big" if i % 3 else "small") for i in range(3_000)], "doc_id long, text string, lang string, source string")
    _, rates = mixing.sampling_rates(table, folder)
    cells = spark.read.parquet(f"{folder}/cells").join(rates, list(mixing.DIMENSIONS)).collect()
    for of, names in (("lang", ("en", "fr")), ("source", ("big", "small"))):
        there = [sum(c.tokens for c in cells if c[of] == n) for n in names]
        kept = [sum(c.tokens * c.probability for c in cells if c[of] == n) for n in names]
        weights = [t**mixing.TEMPER for t in there]
        want = [mixing.SHARE * sum(there) * w / sum(weights) for w in weights]
        assert np.allclose(kept, want, rtol=0.02)
    kept = mixing.sample_mixture(docs, folder + "-odd")
    assert kept.columns == docs.columns and kept.count() <= docs.count()
    assert mixing.sample_mixture(no_docs, folder + "-none").count() == 0


def plain_raking(cells, targets, share):
    """Tokens kept of each (source, lang, topic), scaled value by value in a plain loop."""
    kept = {c: n * share for c, n in cells.items()}
    for _ in range(500):
        for d, wanted in enumerate(targets):
            for value, target in wanted.items():
                there = sum(n for c, n in kept.items() if c[d] == value)
                kept |= {c: n * target / there for c, n in kept.items() if c[d] == value and there}
    return kept


def test_mixture_meets_given_targets(spark, prose, folder):
    table = spark.createDataFrame([(i, prose(i, 40), ("en", "fr", "de")[i % 7 % 3], ("big", "small")[i % 5 % 2], ("news", "code")[i % 2]) for i in range(2_100)], "doc_id long, text string, lang string, source string, topic string")
    given = {"lang": {"en": 3, "fr": 2}, "topic": {"news": 1, "code": 1}, "source": {"big": 2, "small": 1}}
    _, rates = mixing.sampling_rates(table, folder, share=0.3, targets=given)
    found = {tuple(r[d] for d in mixing.DIMENSIONS): (r.tokens, r.tokens * r.probability) for r in spark.read.parquet(f"{folder}/cells").join(rates, list(mixing.DIMENSIONS)).collect()}
    total = 0.3 * sum(n for n, _ in found.values())
    targets = [{v: total * w / sum(given[d].values()) for v, w in given[d].items()} for d in mixing.DIMENSIONS]
    for d, wanted in enumerate(targets):
        for value, target in wanted.items():
            assert sum(k for c, (_, k) in found.items() if c[d] == value) == pytest.approx(target, rel=0.002)
    want = plain_raking({c: n for c, (n, _) in found.items() if c[1] != "de"}, targets, 0.3)
    assert all(k == pytest.approx(want.get(c, 0), rel=0.01) for c, (_, k) in found.items())
    with pytest.raises(ValueError, match="weights"):
        mixing.sampling_rates(table, folder + "-bad", targets={"author": {"x": 1}})


def test_scripts_without_spaces_count_by_letter(spark, folder):
    texts = ["天地玄黄宇宙洪荒" * 30, "a bc  def\n" * 80, "ภาษา ok 天", "한국어 문장", "", None]
    counts = spark.createDataFrame([(t,) for t in texts], "text string").select(mixing.token_count(F.col("text"))).collect()
    assert [c[0] for c in counts] == [240, 240, 6, 2, 0, 0]
    table = spark.createDataFrame([(i, texts[i % 2], ("zh", "en")[i % 2], "web") for i in range(200)], "doc_id long, text string, lang string, source string")
    _, rates = mixing.sampling_rates(table, folder)
    chances = {r.lang: r.probability for r in rates.collect()}
    assert chances["zh"] == pytest.approx(chances["en"], rel=0.002)


def test_small_values_meet_their_own_targets(spark, folder):
    """Beside a source with nearly all tokens, ten have some 0.1 % each and other languages."""
    cells = [("hot", "en", "prose", 900_000.0), ("hot", "fr", "prose", 90_000.0), ("hot", "en", "legal", 9_000.0)]
    cells += [(f"small{i}", lang, topic, 100.0 * (i + 1) * n) for i in range(10) for lang, topic, n in (("en", "prose", 1), ("fr", "prose", 5), ("fr", "legal", 2))]
    table = mixing.with_targets(spark.createDataFrame(cells, "source string, lang string, topic string, tokens double"), 0.7, 0.7)
    table.write.parquet(folder)
    kept = mixing.rake(spark.read.parquet(folder), 0.7, folder + "-raked").collect()
    assert len(kept) == len(cells) and all(0 <= r.kept <= r.tokens for r in kept)
    for d in mixing.DIMENSIONS:
        for value, target in {(r[d], r[f"{d}_target"]) for r in kept}:
            assert sum(r.kept for r in kept if r[d] == value) == pytest.approx(target, rel=0.002)


def test_targets_that_contradict_each_other_are_reported(spark, folder, caplog):
    cells = [("a", "en", "prose", 100.0, 90.0, 50.0, 100.0), ("b", "fr", "prose", 100.0, 10.0, 50.0, 100.0)]
    table = spark.createDataFrame(cells, "source string, lang string, topic string, tokens double, source_target double, lang_target double, topic_target double")
    assert mixing.rake(table, 0.5, folder).count() == 2
    assert "mixing targets cannot be met together" in caplog.text
    assert {r.dimension for r in spark.read.parquet(f"{folder}/missed").collect()} & {"source", "lang"}


def test_word_hashes_hold_no_copy_of_the_batch(prose):
    texts = pa.array([prose(k, 20_000) for k in range(80)])
    before = pa.total_allocated_bytes()
    held = [pa.total_allocated_bytes() - before for _ in hashed_words(texts)]
    assert len(held) > 4 and max(held) < texts.nbytes / 4


def test_long_texts_reach_python_in_small_batches(spark, prose):
    texts = spark.range(0, 3_000, 1, 1).select(F.col("id").alias("doc_id"), F.repeat(F.lit(prose(4, 100)), 10).alias("text"))
    near_duplicates.document_sets(texts, 5)
    sizes = texts.mapInArrow(lambda batches: (pa.RecordBatch.from_pydict({"size": [b.nbytes]}) for b in batches), "size long")
    assert max(r.size for r in sizes.collect()) < 5 << 20
