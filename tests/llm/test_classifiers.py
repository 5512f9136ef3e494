import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from medbuy.llm import language, quality, queries, toxicity
from medbuy.llm.texts import shared_folder
from tests.llm.texts import ODD_TEXTS, no_documents, odd_documents, prose


@pytest.fixture(scope="module")
def middle_dir(small_dir):
    return small_dir.replace("sf0.001", "sf0.01")


def right(scored, truth, column):
    """Share of right predictions among held-out rows with a label."""
    rows = scored.where("held_out").join(truth.where(F.col(column).isNotNull()), "doc_id").select("predicted", column).collect()
    return sum(r[0] == r[1] for r in rows) / len(rows)


def test_held_out_accuracy(spark, middle_dir):
    labels = queries.read(spark, middle_dir, "labels")
    assert right(queries.document_toxicity(spark, middle_dir), labels, "toxic") >= 0.95
    assert right(queries.document_quality(spark, middle_dir), labels, "quality") >= 0.9
    found = queries.document_language(spark, middle_dir).withColumnRenamed("lang_pred", "predicted")
    assert right(found, queries.read(spark, middle_dir, "documents"), "lang") >= 0.98


def test_disguised_words_are_restored():
    # Invented text; the model of letters comes from its plain words.
    plain = ["the silly goose went to the market and bought bread"] * 50
    costs = toxicity.letter_costs(toxicity.letter_counts(pa.array(plain)))
    assert [toxicity.restore_word(w, costs) for w in ("s1lly", "g00se", "s.i.l.l.y", "siiiilly", "br3@d")] == ["silly", "goose", "silly", "silly", "bread"]


def best_path(word, costs):
    """The cheapest of all readings of a short word, by trying each."""
    code = lambda letter: ord(letter) - 96 if "a" <= letter <= "z" else 0

    def price(letters):
        codes = [0, 0, *map(code, letters), 0]
        return sum(costs[codes[i : i + 3][0], codes[i + 1], codes[i + 2]] for i in range(len(codes) - 2))

    paths = [(0.0, "", "")]
    for c in word:
        drop, options = toxicity._readings(c)
        paths = [(cost + extra, letters + letter, c) for cost, letters, last in paths for letter, _, extra in options] + [
            (cost + (toxicity.REPEAT_COST if drop is None else drop), letters, last) for cost, letters, last in paths if drop is not None or c == last]
    return min(cost + price(letters) for cost, letters, _ in paths), {letters for cost, letters, _ in paths}, price, paths


def test_restored_word_is_the_cheapest_reading():
    rng = random.Random(7)
    costs = toxicity.letter_costs(toxicity.letter_counts(pa.array(["the silly goose went to the market and bought a boat"] * 20)))
    for _ in range(200):
        word = "".join(rng.choices("seloo1035@.!4", k=rng.randrange(1, 7)))
        least, readings, price, paths = best_path(word, costs)
        restored = toxicity.restore_word(word, costs)
        assert restored in readings
        assert min(cost for cost, letters, _ in paths if letters == restored) + price(restored) == pytest.approx(least), word


def test_one_clear_insult_counts_in_a_long_text(spark):
    # Invented texts and insults.
    rng = random.Random(9)
    plain = [" ".join(prose(rng, 40)) for _ in range(300)]
    toxic = [f"{' '.join(prose(rng, 20))} {' '.join(rng.choices(['stupid', 'moron', 'scum'], k=6))}" for _ in range(60)]
    texts = pa.array(plain + toxic)
    costs = toxicity.letter_costs(toxicity.letter_counts(texts))
    model = toxicity.train(texts, np.repeat([0.0, 1.0], [300, 60]), costs)
    scores = model.score(pa.array([" ".join(prose(rng, 100)) + end for end in (" stupid", " scum", "")]), toxicity.Restorer(costs))
    assert scores[0] > 0.5 and scores[1] > 0.5 and scores[2] < 0.1


def test_disguised_words_count_in_scores(spark):
    # Invented texts and insults, disguised for the test.
    plain = ["he is a kind man", "he is at home"] * 100
    toxic = ["he is a moron", "he is stupid"] * 100
    texts = pa.array(plain + toxic)
    costs = toxicity.letter_costs(toxicity.letter_counts(texts))
    model = toxicity.train(texts, np.repeat([0.0, 1.0], 200), costs)
    disguised = ["he is stuupid", "he is a mooron", "he is st\u00fcpid", "he is m 0 r 0 n", "he is a m o r o n", "he is $ t u p 1 d", "s o s t u p i d", "he is st up id", "he is a mor on"]
    ordinary = ["he is kind", "he is a good fellow", "he has plan a b c", "1 2 3 4 a 5", "$ 5 | 6"]
    docs = spark.createDataFrame(list(enumerate(disguised + ordinary)), "doc_id long, text string")
    scores = dict(toxicity.score_toxicity(docs, model).collect())
    assert all(scores[i] > 0.5 for i in range(len(disguised))), scores
    assert all(scores[i] < 0.5 for i in range(len(disguised), len(scores))), scores


def test_odd_rows(spark):
    docs = odd_documents(spark)
    texts = pa.array([t for _, t in ODD_TEXTS])
    costs = toxicity.letter_costs(toxicity.letter_counts(texts))
    scored = [toxicity.score_toxicity(docs, toxicity.train(texts, (pa.compute.is_null(texts)).to_numpy(False).astype(float), costs)),
              quality.score_quality(docs, quality.train(pa.array([], pa.string()), []))]
    for df in scored:
        rows = df.collect()
        assert len(rows) == len(ODD_TEXTS) and all(0 <= r.score <= 1 for r in rows)
    rng = random.Random(1)
    model = language.train(pa.array([" ".join(prose(rng, 9)) for _ in range(9)] + ["été où ça"] * 9), ["a"] * 9 + ["b"] * 9)
    found = {(r.doc_id, r.lang_pred) for r in language.identify_language(docs, model).collect()}
    assert {(1, "und"), (2, "und"), (3, "und")} <= found
    assert language.identify_language(no_documents(spark), model).count() == 0


def test_stages(spark, small_dir):
    docs = queries.read(spark, small_dir, "documents")
    odd = odd_documents(spark)
    for name, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, odd, small_dir).columns == odd.columns, name
        assert stage(spark, odd.limit(0), small_dir).count() == 0, name
        kept = stage(spark, docs, small_dir)
        assert kept.schema.simpleString() == docs.schema.simpleString() and 0 < kept.count() <= docs.count()
        docs = kept
    index = shared_folder(spark, "lasting-index")
    assert [corpus_pipeline.run(spark, small_dir, index).count() for _ in range(2)] == [docs.count()] * 2
    seen = queries.read(spark, small_dir, "documents")
    assert corpus_pipeline.drop_exact_copies(spark, seen, "another folder", index).count() < seen.count() / 10  # only those that an earlier stage had dropped
