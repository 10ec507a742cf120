"""Language identification: held-out accuracy and texts without letters."""

from collections import Counter
from random import Random

import numpy as np
from pyspark.sql import functions as F

from lakekit.llm import languages, queries


def test_held_out_accuracy(spark, sf01):
    langs = {r.doc_id: r.lang for r in spark.read.parquet(f"{sf01}/documents.parquet").collect()}
    out = queries.document_languages(spark, sf01).collect()
    assert len(out) == len(langs)
    held = [r for r in out if r.held_out]
    assert sum(r.lang_pred == langs[r.doc_id] for r in held) >= 0.98 * len(held)
    assert all(0 <= r.score <= 1 for r in out)


def keyed(counts):
    """A model of (kind, token, language, count) rows."""
    langs = sorted({lang for _, _, lang, _ in counts})
    keys = [languages.word_keys([token]) if kind == 0 else languages.gram_keys([token.replace(" ", "")], kind)[0][
        0 if token.startswith(" ") or kind == 1 else 1:][:1] for kind, token, *_ in counts]
    return languages.LanguageModel(langs, np.array([c[0] for c in counts]), np.concatenate(keys),
                                   np.array([langs.index(c[2]) for c in counts]), np.array([c[3] for c in counts]))


def test_words_then_shorter_grams():
    others = [(kind, letter * max(1, kind), lang, 20) for kind in (0, 1, 3) for lang, letter in (("de", "ж"), ("en", "ш"))]
    model = keyed([(0, "the", "en", 9), (0, "der", "de", 9), (3, "sch", "de", 5), (1, "w", "en", 3), (1, "s", "en", 4), *others])
    best = lambda row: model.languages[row.argmax()] if row.any() else None
    assert [best(row) for row in model.scores(["the", "der", "schiff", "wxq", "漢"])] == ["en", "de", "de", "en", None]


def test_scores_equal_a_dictionary_of_strings(spark):
    """The same rule with plain dictionaries, over words of several languages made up for the test."""
    random = Random(8)
    syllables = {"aa": ["ka", "to", "ri", "é"], "bb": ["sch", "er", "to", "ung"], "cc": ["x", "ka"]}
    texts = [(" ".join("".join(random.choices(syllables[lang], k=random.randint(1, 4))) for _ in range(30)), lang)
             for lang in random.choices(list(syllables), [5, 3, 1], k=60)]
    model = languages.train(spark.createDataFrame(texts, "text string, lang string").repartition(5))
    counts = Counter((0, word, lang) for text, lang in texts for word in text.split())
    marked = lambda word, n: [f" {word} "[i:i + n] for i in range(len(word) + 3 - n)] if n > 1 else list(word)
    for _, word, lang in list(counts):
        counts.update((n, gram, lang) for n in range(1, 6) for gram in marked(word, n))
    sums = Counter()
    for (kind, _, lang), n in counts.items():
        sums[kind, lang] += n
    langs = sorted(syllables)

    def row(kind, token):
        own = [counts[kind, token, lang] for lang in langs]
        shared = languages.PRIOR * sum(own) / sum(sums[kind, lang] for lang in langs)
        return sum(own) and np.log([(n + shared) / (sums[kind, lang] + languages.PRIOR) for n, lang in zip(own, langs)])

    def score(word):
        tries = [[row(0, word)], *([row(n, gram) for gram in marked(word, n)] for n in range(5, 0, -1))]
        return next((np.mean(known, axis=0) for rows in tries if (known := [r for r in rows if not np.isscalar(r)])), np.zeros(3))

    asked = [*texts[0][0].split(), "katori", "schx", "éé", "unger", "zzz", "zk", "漢"]
    assert np.allclose(model.scores(asked), [score(word) for word in asked], atol=1e-4)


def test_odd_rows(spark, documents, odd_rows):
    marks = [(30, "123 --- ²"), (31, "the cat " * 20)]
    docs = documents([*odd_rows, *marks]).withColumn("lang", F.when(F.col("doc_id") > 7, "en"))
    model = languages.train(docs)
    out = docs.select("doc_id", "text", languages.language(spark, F.col("text"), model).alias("found")).collect()
    for r in out:
        lettered = any(map(str.isalpha, r.text or ""))
        assert r.found.lang == ("en" if lettered else "und")
        assert r.found.score == (1 if lettered else 0)
    kept = languages.with_known_language(spark, docs, model)
    assert kept.columns == docs.columns and kept.count() == len(out) - 4
    nothing = languages.train(documents([]))
    assert {r.found.lang for r in docs.select(
        languages.language(spark, F.col("text"), nothing).alias("found")).collect()} == {"und"}


def test_tiny_language_beside_a_large_one(spark, sf01):
    """A single text in a language made up for the test is known and takes no English ones over."""
    english = spark.read.parquet(f"{sf01}/documents.parquet").where("lang = 'en'").select("text", "lang")
    tiny = "zorvak melunti prashko " * 20
    docs = english.unionByName(spark.createDataFrame([(tiny, "xx")], english.schema))
    # With a sample of 100 documents, most English texts were not seen in training.
    for bounds, least in (({}, 1), ({"documents": 100}, 0.98)):
        model = languages.train(docs, **bounds)
        found = docs.select("lang", languages.language(spark, F.col("text"), model)["lang"].alias("found")).collect()
        assert [r.found for r in found if r.lang == "xx"] == ["xx"]
        assert sum(r.lang == r.found for r in found) >= least * len(found)


def test_unlabelled_documents_stay(spark, documents, odd_rows):
    docs = documents([*odd_rows, (30, "123 --- ²")])
    kept = languages.with_known_language(spark, docs, languages.train(docs)).collect()
    want = [text for _, text in odd_rows if any(map(str.isalpha, text or ""))]
    assert sorted(r.text for r in kept) == sorted(want)
