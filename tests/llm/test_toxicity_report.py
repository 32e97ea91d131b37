"""Toxicity of a small made-up corpus: who is learned from, and odd rows."""

import random
import zlib

from stratus.llm.toxicity import toxicity_report

BAD = ["grumblefrotz", "snarkwaddle", "blightmonger"]


def _corpus():
    rng = random.Random(8)
    words = ["river", "lamp", "stone", "walks", "beside", "garden", "evening", "quiet", "paper", "window"]
    docs, labels = [], []
    for k in range(900):
        toxic = k % 3 == 0
        text = " ".join(rng.choices(words, k=12) + (rng.choices(BAD, k=3) if toxic else []))
        docs.append((k, text))
        labels.append((k, int(toxic)))
    return docs + [(900, None), (901, ""), (None, "river lamp"), (902, docs[0][1]), (903, docs[0][1])], labels + [(902, 0), (903, 0)]


def test_report_does_not_depend_on_partitions(spark):
    docs, labels = _corpus()
    found = []
    for parts in (1, 5):
        rows = toxicity_report(spark.createDataFrame(docs, "doc_id long, text string").repartition(parts),
                               spark.createDataFrame(labels, "doc_id long, toxic int").repartition(parts)).collect()
        assert len(rows) == len(docs)
        found.append({r.doc_id: (r.held_out, round(r.score, 9), r.predicted) for r in rows})
    assert found[0] == found[1]
    assert all(held == (zlib.crc32(str(i).encode()) % 4 == 2) for i, (held, _, _) in found[0].items() if i is not None)
    assert all(predicted == (score >= 0.3) for _, score, predicted in found[0].values())
    held = [(i, predicted) for i, (held, _, predicted) in found[0].items() if held and i is not None and i < 900]
    assert sum(predicted == (i % 3 == 0) for i, predicted in held) > 0.95 * len(held)
    assert found[0][900][2] == found[0][901][2] == 0


def test_no_documents_or_labels(spark):
    docs, labels = _corpus()
    some, none = spark.createDataFrame(docs[:9], "doc_id long, text string"), spark.createDataFrame([], "doc_id long, toxic int")
    assert {r.predicted for r in toxicity_report(some, none).collect()} == {0}
    assert toxicity_report(some.limit(0), none).collect() == []
