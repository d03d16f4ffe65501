"""Groups of near-duplicate documents by word-shingle overlap.

The search answers, for every document, "which others hold at least T of my
shingles?" over inverted lists.  As in DivideSkip, a document's lists are
divided by length: any partner must appear on one of its |x| - T + 1 shortest
lists, so only those are merged, and the long lists are probed by binary
search for the few candidates that the merge yields.

Pairs that share a rare shingle by chance grow faster than the corpus.  Most of
them go before any whole set travels: the counts of both sets' hashes per range
give an upper limit of their overlap.

Exact copies share one node.  Within a list, documents are first compared
with a few leaders of the list; only documents that this leaves in different
groups are compared further, block by block.  A list of near copies therefore
never becomes a table of its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskline.llm.common import map_batches, split_batch, stage, unused_name
from riskline.llm.components import components
from riskline.llm.shingles import most_in_common, shingle_set, shingles, slot_counts

SHINGLE_WORDS = 5
PERCENT = 80  # least similarity
SLOT_BITS = 22
COUNT_BLOCK = 1 << 12  # slots whose counts travel together
SHORT_LIST = 32
BLOCK_SHINGLES = 1 << 16  # half a megabyte
#: Each pattern picks one leader of a list: the node that is smallest after an exclusive or.
LEADER_PATTERNS = tuple(int(xxhash.xxh64_intdigest(str(i))) - 2**63 for i in range(12))


def _slots(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> np.uint64(64 - SLOT_BITS)).astype(np.int64)


def _node(shingles: np.ndarray) -> np.int64:
    """Fingerprint of a shingle set."""
    return np.uint64(xxhash.xxh3_64_intdigest(shingles.tobytes())).view(np.int64)


def _packed(counts: np.ndarray) -> bytes:
    """Counts in the narrowest integers that hold them, compressed."""
    return zstandard.compress(counts.astype(np.min_scalar_type(int(counts.max()))).tobytes(), 1)


def _unpacked(data: bytes) -> np.ndarray:
    raw = zstandard.decompress(data)
    return np.frombuffer(raw, f"u{len(raw) // COUNT_BLOCK}").astype(np.int64)


def _list_lengths(docs: DataFrame, size: int) -> np.ndarray:
    """How many postings fall in each of 2^22 hash slots, over all documents.

    The table orders shingles from short to long lists.  Its size is fixed;
    shingles that share a slot only make the order less sharp, never wrong.
    Each task sends its counts in packed blocks, which are added up per block.
    """
    schema = "block int, counts binary"

    def blocks(totals: dict[int, np.ndarray]) -> pa.RecordBatch:
        packed = [_packed(t) for t in totals.values()]
        return pa.RecordBatch.from_arrays([pa.array(list(totals), pa.int32()), pa.array(packed, pa.binary())], ["block", "counts"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << SLOT_BITS, np.int64)
        for batch in batches:
            for part in split_batch(batch):
                for text in part["text"].to_pylist():
                    np.add.at(total, _slots(shingles(text, size)), 1)
        yield blocks({i: t for i, t in enumerate(total.reshape(-1, COUNT_BLOCK)) if t.any()})

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, data in zip(batch["block"].to_pylist(), batch["counts"].to_pylist()):
                totals.setdefault(block, np.zeros(COUNT_BLOCK, np.int64))[:] += _unpacked(data)
        yield blocks(totals)

    found = docs.select("text").mapInArrow(count, schema).repartition("block").mapInArrow(add, schema)
    lengths = np.zeros(1 << SLOT_BITS, np.int32).reshape(-1, COUNT_BLOCK)
    for row in found.collect():  # one row for each block, at most 1,024
        lengths[row["block"]] = np.minimum(_unpacked(row["counts"]), np.iinfo(np.int32).max)
    return lengths.reshape(-1)


def _short_lists(docs: DataFrame, size: int, percent: int, lengths: np.ndarray) -> DataFrame:
    """Per row: set size, set fingerprint and the shingles of its short lists."""
    shared = docs.sparkSession.sparkContext.broadcast(lengths)

    def divide(batch: pa.RecordBatch) -> dict:
        out: dict[str, list] = {"id": batch["id"], "row": batch["row"], "n": [], "node": [], "short": []}
        for text in batch["text"].to_pylist():
            s = shingle_set(text, size)
            need = -(-percent * len(s) // 100)
            order = np.lexsort((s, shared.value[_slots(s)]))
            out["n"].append(len(s))
            out["node"].append(_node(s))
            out["short"].append(s[order[: len(s) - need + 1]].view(np.int64) if len(s) else [])
        return out

    return map_batches(docs, "id bigint, row bigint, n bigint, node bigint, short array<bigint>", divide)


def _compatible(x: Column, y: Column, percent: int) -> Column:
    """Whether two postings of one shingle can belong to similar sets.

    A posting holds ``n`` (set size) and ``pos`` (place of the shingle in the
    set's order).  Sizes must be close, and if this is the first shingle in
    common, the rest must still suffice.
    """
    close = 100 * F.least(x["n"], y["n"]) >= percent * F.greatest(x["n"], y["n"])
    rest = F.least(x["n"] - x["pos"], y["n"] - y["pos"])
    return close & ((100 + percent) * rest >= percent * (x["n"] + y["n"]))


def _open_postings(grouped: DataFrame, percent: int) -> DataFrame:
    """Postings that may still link two groups, with the largest group
    (``main``) of their list.

    On a short list a posting counts only if another group's posting there is
    compatible with it; on a long list every posting counts.
    """
    per_root = grouped.groupBy("shingle", "root").agg(F.count("*").alias("n"))
    largest = per_root.groupBy("shingle").agg(
        F.max(F.struct("n", "root")).alias("m"), F.count("*").alias("groups"), F.sum("n").alias("length")
    )
    largest = largest.where("groups > 1").select("shingle", F.col("m.root").alias("main"), "length")
    unsettled = grouped.join(largest, "shingle").select("shingle", "main", "length", F.struct("node", "n", "pos", "root").alias("p"))
    short = unsettled.where(F.col("length") <= SHORT_LIST).groupBy("shingle", "main").agg(F.collect_list("p").alias("l"))
    met = F.filter("l", lambda x: F.exists("l", lambda y: (x["root"] != y["root"]) & _compatible(x, y, percent)))
    short = short.select("shingle", "main", F.explode(met).alias("p"))
    long = unsettled.where(F.col("length") > SHORT_LIST)
    return short.union(long.select("shingle", "main", "p")).select("shingle", "main", "p.*")


def _joined(pairs: DataFrame, sets: DataFrame, column: str) -> DataFrame:
    """Pairs (``a``, ``b``) with one column of the sets of both.  Sets that no
    pair names are left out first, so that they need not travel if the pairs are
    few enough for Spark to broadcast."""
    left = sets.select(F.col("node").alias("a"), F.col(column).alias("of_a")).join(pairs.select("a"), "a", "left_semi")
    right = sets.select(F.col("node").alias("b"), F.col(column).alias("of_b")).join(pairs.select("b"), "b", "left_semi")
    return pairs.join(left, "a").join(right, "b").select("a", "b", "of_a", "of_b")


def _alike(both: int | float, x: int, y: int, percent: int) -> bool:
    return 100 * both >= percent * (x + y - both)


def _possible(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Leave out pairs whose slot counts rule out enough common shingles."""

    def bound(batch: pa.RecordBatch) -> dict:
        keep = []
        for raw_a, raw_b in zip(batch["of_a"], batch["of_b"]):
            x, y = np.frombuffer(raw_a.as_buffer(), np.uint8), np.frombuffer(raw_b.as_buffer(), np.uint8)
            most = most_in_common(x, y)
            keep.append(most == float("inf") or _alike(most, int(x.sum()), int(y.sum()), percent))
        chosen = pa.array(keep, pa.bool_())
        return {"a": batch["a"].filter(chosen), "b": batch["b"].filter(chosen)}

    return map_batches(_joined(pairs, sets, "slots"), "a bigint, b bigint", bound)


def _probe(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs (``a``, ``b``) whose sets are similar enough, by binary search of
    one set's shingles in the other."""

    def overlap(batch: pa.RecordBatch) -> dict:
        keep = []
        for raw_a, raw_b in zip(batch["of_a"], batch["of_b"]):
            x, y = np.frombuffer(raw_a.as_buffer(), np.uint64), np.frombuffer(raw_b.as_buffer(), np.uint64)
            at = np.searchsorted(y, x)
            both = int((y[np.minimum(at, len(y) - 1)] == x).sum())
            keep.append(_alike(both, len(x), len(y), percent))
        chosen = pa.array(keep, pa.bool_())
        return {"a": batch["a"].filter(chosen), "b": batch["b"].filter(chosen)}

    return map_batches(_joined(pairs, sets, "shingles"), "a bigint, b bigint", overlap)


def _blocks(members: DataFrame, sets: DataFrame) -> DataFrame:
    """Pack the members of each group into rows of about BLOCK_SHINGLES shingles."""
    blocks = members.groupBy("main").agg(F.ceil(F.sum("n") / BLOCK_SHINGLES).alias("blocks"))
    placed = members.join(blocks, "main").withColumn("block", F.pmod(F.xxhash64("node"), "blocks"))
    needed = sets.select("node", "shingles").join(members.select("node"), "node", "left_semi")
    return placed.join(needed, "node").groupBy("main", "block").agg(
        F.collect_list(F.struct("node", "root", "shingles")).alias("members")
    )


def _compare_blocks(queries: DataFrame, members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links between the queries and the members of each group (``main``).

    Both sides travel in blocks, and a query yields one link at most to each
    part of a block that is linked already, so no row stands for a mere pair.
    """

    def open_block(cell: pa.ListScalar) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
        rows = cell.values
        shingles = [np.frombuffer(v.as_buffer(), np.uint64) for v in rows.field("shingles")]
        return rows.field("node").to_numpy(), rows.field("root").to_numpy(), shingles

    def compare(batch: pa.RecordBatch) -> dict:
        out_a, out_b = [], []
        for q, m in zip(batch["q"], batch["m"]):
            nodes, roots, shingles = open_block(m)
            sizes = np.array([len(s) for s in shingles])
            starts, merged = np.cumsum(sizes) - sizes, np.concatenate(shingles)
            for node, root, mine in zip(*open_block(q)):
                at = np.minimum(np.searchsorted(mine, merged), len(mine) - 1)
                both = np.add.reduceat((mine[at] == merged).astype(np.int64), starts)
                similar = (100 * both >= percent * (sizes + len(mine) - both)) & (roots != root)
                _, first = np.unique(roots[similar], return_index=True)
                found = nodes[similar][first]
                out_a += [node] * len(found)
                out_b += found.tolist()
        return {"a": out_a, "b": out_b}

    q = _blocks(queries, sets).select("main", F.col("members").alias("q"))
    m = _blocks(members, sets).select("main", F.col("members").alias("m"))
    return map_batches(q.join(m, "main").select("q", "m"), "a bigint, b bigint", compare)


def _likely(rows: DataFrame, wanted: DataFrame, key: str) -> DataFrame:
    """Leave out most rows whose ``key`` is not in ``wanted``, and no other.

    The wanted keys mark bits of a bitmap of 16 MB at most, whatever the input,
    so the rows need no shuffle.  A join must follow: keys can share a bit, and
    with billions of wanted keys few rows are left out.
    """
    place = F.pmod(F.xxhash64(key), F.lit(1 << 27)) + 1
    bucket, bit = F.bitmap_bucket_number(place), F.bitmap_bit_position(place)
    bitmap = wanted.groupBy(bucket.alias("bucket")).agg(F.bitmap_construct_agg(bit).alias("bits"))
    byte = F.conv(F.hex(F.substring("bits", (bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("bigint")
    marked = rows.withColumn("bucket", bucket).join(F.broadcast(bitmap), "bucket")
    return marked.where(F.getbit(byte, (bit % 8).cast("int")) == 1).select(*rows.columns)


def _wanted_texts(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """One row of ``docs`` for each ``row`` of ``wanted``, which holds none twice.

    An inner join, because Spark moves a semi-join in front of the bitmap, and
    then every text travels.
    """
    return _likely(docs, wanted, "row").join(wanted, "row").dropDuplicates(["row"])


def _row_key(id_col: str, text_col: str) -> Column:
    """Tells rows apart by id and text; never null."""
    return F.xxhash64(F.col(id_col).cast("bigint"), F.col(text_col))


def near_duplicate_groups(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = SHINGLE_WORDS, percent: int = PERCENT
) -> DataFrame:
    """Group documents whose ``size``-word shingle sets have a Jaccard
    similarity of at least ``percent`` %, directly or through others.

    Returns ``id_col``, ``n_shingles`` (set size) and ``component_id``, the
    smallest id of the document's group.  A null text or one without words
    has no shingles and is alone, as is a text like no other.  Repeated rows
    are copies of each other.  A row without an id joins its group but does
    not name it.  No pair is skipped: every link between different texts
    is either found or implied by others.
    """
    return _grouped_rows(docs, id_col, text_col, size, percent).select(
        F.col("id").alias(id_col),
        F.col("n").alias("n_shingles"),
        F.coalesce("component_id", "id").alias("component_id"),
    )


def _grouped_rows(docs: DataFrame, id_col: str, text_col: str, size: int, percent: int) -> DataFrame:
    """Every row's id, key (``row``), set size, group (``root``, null without
    shingles) and the group's smallest id."""
    row = _row_key(id_col, text_col).alias("row")
    docs = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"), row)
    nodes = stage(_short_lists(docs, size, percent, _list_lengths(docs, size)), "near-duplicates")

    # Postings on lists that at least two different sets are on.
    postings = nodes.select("node", "n", F.posexplode("short").alias("pos", "shingle"))
    shared = postings.groupBy("shingle").agg(F.min("node").alias("lo"), F.max("node").alias("hi")).where("lo <> hi")
    lists = stage(postings.join(shared.select("shingle"), "shingle").distinct(), "near-duplicates")
    alone = lists.withColumn("root", F.col("node"))
    lists = stage(_open_postings(alone, percent).select("shingle", "node", "n", "pos"), "near-duplicates")

    # Whole shingle sets of the texts on those lists, one text per set.  Rows
    # with an id go first: those without share a key if their texts are equal.
    one = F.min(F.struct(F.col("id").isNull(), "row"))["row"]
    wanted = lists.select("node").distinct().join(nodes, "node").groupBy("node").agg(one.alias("row"))

    def whole(batch: pa.RecordBatch) -> dict:
        sets = [shingle_set(t, size) for t in batch["text"].to_pylist()]
        return {
            "node": [_node(s) for s in sets],
            "slots": [slot_counts(s).tobytes() for s in sets],
            "shingles": [s.tobytes() for s in sets],
        }

    wanted = stage(wanted.select("row"), "near-duplicates")
    sets = stage(map_batches(_wanted_texts(docs, wanted), "node bigint, slots binary, shingles binary", whole), "near-duplicates")

    # First every posting against the leaders of its list.
    entry = lambda p: F.struct(F.col("node").bitwiseXOR(F.lit(p)).alias("_key"), "node", "n", "pos")
    leaders = lists.groupBy("shingle").agg(F.array(*[F.min(entry(p)) for p in LEADER_PATTERNS]).alias("l"), F.count("*").alias("length"))
    plain = F.array_distinct(F.transform("l", lambda l: F.struct(*[l[c].alias(c) for c in ("node", "n", "pos")])))
    leaders = stage(leaders.select("shingle", "length", plain.alias("l")), "near-duplicates")
    tried = lists.join(leaders.select("shingle", F.explode("l").alias("l")), "shingle").where(F.col("node") != F.col("l.node"))
    tried = tried.where(_compatible(F.struct("n", "pos"), F.col("l"), percent))
    tried = tried.select(F.greatest("node", "l.node").alias("a"), F.least("node", "l.node").alias("b")).distinct()
    tried = stage(_possible(tried, sets, percent), "near-duplicates")
    links = stage(_probe(tried, sets, percent), "near-duplicates")

    # Where all but one on a list led it, every pair there has been compared.
    # A similar pair always meets on the list of its first common shingle, so
    # each of these lists can be left alone, whatever the others still hold.
    open_lists = leaders.where(F.col("length") - F.size("l") > 1).select("shingle")
    lists = lists.join(open_lists, "shingle", "left_semi")

    # Then the lists that still hold several groups.  Texts outside a list's
    # largest group are compared with everything that such lists hold.
    roots = components(links)
    grouped = lists.join(roots, "node", "left").select(*lists.columns, F.coalesce("root", "node").alias("root"))
    outside = _open_postings(grouped, percent).where("root <> main").select("main", "node", "n", "root").distinct()
    outside = stage(outside, "near-duplicates")
    inside = grouped.join(outside.select(F.col("main").alias("root")).distinct(), "root")
    inside = inside.select(F.col("root").alias("main"), "node", "n", "root").distinct()
    rest = _compare_blocks(outside, stage(inside.unionByName(outside), "near-duplicates"), sets, percent)
    roots = components(links.union(rest))

    placed = nodes.join(roots, "node", "left").select(
        "id", "row", "n", F.when(F.col("n") > 0, F.coalesce("root", "node")).alias("root")
    )
    names = placed.where("root is not null").groupBy("root").agg(F.min("id").alias("component_id"))
    # Written out first: Spark can split a large group only between two plain shuffles.
    return placed.join(stage(names, "near-duplicates"), "root", "left")


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Keep one document of each near-duplicate group: the one with the
    smallest id.  Rows that share an id but hold unrelated texts are judged
    apart; of rows equal in id and text one stays.  Rows without an id cannot
    be told apart and all stay."""
    rows = _grouped_rows(docs, id_col, text_col, SHINGLE_WORDS, PERCENT).where("id is not null")
    first = rows.where(F.col("id") == F.coalesce("component_id", "id"))
    # A text without shingles is a group of its own.
    alone = F.when(F.col("root").isNull(), F.col("row"))
    row, copy = unused_name(docs, "row_key"), unused_name(docs, "copy")
    kept = first.groupBy("root", alone).agg(F.min("row").alias(row)).select(row)
    once = Window.partitionBy(row).orderBy(row)
    named = docs.where(F.col(id_col).isNotNull()).withColumn(row, _row_key(id_col, text_col))
    named = named.join(kept, row, "left_semi").select("*", F.row_number().over(once).alias(copy))
    named = named.where(F.col(copy) == 1).select(*[F.col(f"`{c}`") for c in docs.columns])
    return named.unionByName(docs.where(F.col(id_col).isNull()))
