"""Digests and the whole pipeline over documents made up for the test."""

from hashlib import sha256

import corpus_pipeline
from riskline.llm import queries

RIVER = (
    "The river rose in the night and by morning the lower fields were under water. Farmers moved their cattle to the "
    "ridge, where an old barn gave some shelter from the rain, and then went back for the hay that was still dry."
)
CLOCK = (
    "For many years the clock on the town hall was wound by hand, a task that took one man an hour every Monday. When "
    "he retired nobody wanted the key, so the council bought a small motor and the bells have been late ever since."
)
BREAD = (
    "Good bread needs little more than flour, salt and time. Let the dough rest in a cool place until it has doubled, "
    "fold it twice with wet hands, and bake it in a closed pot so that the steam keeps the crust soft at first."
)
QUESTION = "Which metal is liquid at room temperature and was once used by makers of felt hats in large workshops?"


def documents(spark, folder, rows):
    spark.createDataFrame(rows, "doc_id bigint, text string").write.parquet(f"{folder}/documents.parquet")
    return str(folder)


def test_personal_data_digest_lists_base_spans_by_kind(spark, tmp_path):
    text = "Zoë: call +1 555 123 4567 or write to ann@example.com, host 10.0.0.7"
    tables = documents(spark, tmp_path, [(1, text), (2, ""), (3, None)])
    spans = []
    for kind, value in (("email", "ann@example.com"), ("ip", "10.0.0.7"), ("phone", "+1 555 123 4567")):
        start = text.index(value)
        spans.append(f"{kind}:{start}:{start + len(value)}")
    rows = {r.doc_id: r for r in queries.personal_data_digest(spark, tables).collect()}
    assert rows[1].base_sha256 == sha256(",".join(spans).encode()).hexdigest()
    assert (rows[1].n_email, rows[1].n_ip, rows[1].n_card, rows[1].n_phone) == (1, 1, 0, 1)
    assert {rows[i].base_sha256 for i in (2, 3)} == {sha256(b"").hexdigest()}


def plain_removal(texts, width=200):
    """What is left of each text without the bytes of its repeated strings."""
    data = [t.encode() for t in texts]
    seen = {}
    for i, d in enumerate(data):
        for s in range(len(d) - width + 1):
            seen.setdefault(d[s:s + width], []).append((i, s))
    covered = {(i, b) for places in seen.values() if len(places) > 1 for i, s in places for b in range(s, s + width)}
    return [bytes(c for b, c in enumerate(d) if (i, b) not in covered) for i, d in enumerate(data)]


def test_repeated_bytes_digest_equals_a_plain_search(spark, tmp_path):
    texts = [f"Ä first. {RIVER} {CLOCK}", f"{CLOCK[:150]} {RIVER} end", "xy" * 150, BREAD[:199], BREAD[:199], ""]
    tables = documents(spark, tmp_path, list(enumerate(texts)))
    rows = {r.doc_id: r for r in queries.repeated_byte_removal(spark, tables).collect()}
    for i, kept in enumerate(plain_removal(texts)):
        assert rows[i].kept_sha256 == sha256(kept).hexdigest(), i
        assert rows[i].n_removed == len(texts[i].encode()) - len(kept)


def test_pipeline_keeps_one_clean_copy(spark, tmp_path):
    tables = documents(spark, tmp_path, [
        (1, RIVER),
        (2, RIVER),
        (3, CLOCK),
        (4, CLOCK.replace("ever since", "after that")),
        (5, f"{BREAD} {QUESTION}"),
        (6, "buy now"),
        (7, None),
        (8, BREAD),
    ])
    spark.createDataFrame([(1, QUESTION)], "item_id bigint, text string").write.parquet(f"{tables}/benchmark.parquet")
    out = corpus_pipeline.run(spark, tables)
    kept = {r.doc_id for r in out.collect()}
    assert kept in ({1, 3, 8}, {1, 4, 8})


def test_pipeline_of_an_empty_table(spark, tmp_path):
    tables = documents(spark, tmp_path, [])
    spark.createDataFrame([], "item_id bigint, text string").write.parquet(f"{tables}/benchmark.parquet")
    assert corpus_pipeline.run(spark, tables).count() == 0
