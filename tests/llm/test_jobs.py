"""Jobs learn nothing from the rows that they hold out."""

from __future__ import annotations

import random
import zlib

from quillspark.llm import jobs


def held_out(doc_id, parts, part):
    return zlib.crc32(str(doc_id).encode()) % parts == part


def made_up_texts(n=120):
    """Made-up texts: even ids use one vocabulary, odd ids another."""
    rnd = random.Random(2)
    words = [["river", "stone", "quiet", "valley", "north"], ["kaufen", "jetzt", "billig", "gratis", "klick"]]
    return [(i, " ".join(rnd.choices(words[i % 2], k=40))) for i in range(n)]


def test_held_out_labels_do_not_change_quality_scores(spark, scratch):
    texts, scores = made_up_texts(), []
    for name, flip in (("true", 0), ("flipped", 1)):
        folder = f"{scratch}/{name}"
        spark.createDataFrame([(i, t, "en", "src") for i, t in texts], "doc_id long, text string, lang string, source string").coalesce(
            1).write.parquet(f"{folder}/documents.parquet")
        labels = [(i, (i + 1 + flip * held_out(i, 5, 0)) % 2, 0) for i, _ in texts]
        spark.createDataFrame(labels, "doc_id long, quality int, toxic int").coalesce(1).write.parquet(f"{folder}/labels.parquet")
        scores.append({r["doc_id"]: (r["held_out"], round(r["score"], 6)) for r in jobs.document_quality(spark, folder).collect()})
    assert scores[0] == scores[1]
    assert {i for i, (out, _) in scores[0].items() if out} == {i for i, _ in texts if held_out(i, 5, 0)}


def test_held_out_languages_do_not_change_predictions(spark, scratch):
    texts, found = made_up_texts(), []
    for name, wrong in (("true", None), ("wrong", "xx")):
        rows = [(i, t, wrong if wrong and held_out(i, 4, 2) else ["en", "de"][i % 2]) for i, t in texts]
        spark.createDataFrame(rows, "doc_id long, text string, lang string").coalesce(1).write.parquet(f"{scratch}/{name}/documents.parquet")
        found.append({r["doc_id"]: r["lang_pred"] for r in jobs.document_languages(spark, f"{scratch}/{name}").collect()})
    assert found[0] == found[1] == {i: ["en", "de"][i % 2] for i, _ in texts}
