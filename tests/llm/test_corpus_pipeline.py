"""Which documents each deciding stage of the corpus pipeline keeps; all texts are made up for the test."""

import random

import corpus_pipeline


def test_stages_keep_whole_documents_and_drop_what_they_reject(spark):
    rng = random.Random(8)
    text = lambda n: " ".join(f"word{rng.randrange(10**6)}" for _ in range(n))
    one, two = text(80), text(80)
    texts = [one, one.upper(), one + " end", two, "too short", None, "same " * 50, two + " mail me@x.org"]
    docs = spark.createDataFrame([(k, t, "en", "host", len(t or "")) for k, t in enumerate(texts)],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    ids = lambda df: {r.doc_id for r in df.collect()}
    stages = dict(corpus_pipeline.STAGES)

    alone = stages["near copies"](spark, docs, "")
    assert alone.columns == docs.columns and ids(alone) == {0, 3, 4, 5, 6}
    assert not ids(stages["quality rules"](spark, docs, "")) & {4, 5, 6}

    hidden = {r.doc_id: r for r in stages["personal data"](spark, docs, "").collect()}
    assert hidden[7].text == two + " mail [EMAIL]" and hidden[7].n_chars == len(hidden[7].text)
    assert all(hidden[k].text == texts[k] for k in range(7))
