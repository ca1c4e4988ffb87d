"""Near-duplicate documents by the Jaccard similarity of their word n-grams.

Copies are first reduced to one text.  MinHash signatures are cut into bands,
and the texts that share a band are compared, band by band, on short sketches
of their signatures.  Most texts that meet by chance part there, so what stays
linked are small groups of texts that are truly alike.  Their members are then
compared pair by pair on the full n-gram sets.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sftprep.llm.components import connected_components, local_roots
from sftprep.llm.storage import stored
from sftprep.llm.textbytes import chunks, odd_numbers, scramble, text_ngrams
from sftprep.llm.words import SPACES, single_spaced, whole_text, wide_hash

WORDS = 5
SIMILARITY = 0.8
RECALL = 0.999
# Groups of likely duplicates are compared block by block, and no block holds more than this.
BLOCK_TEXTS = 1000
BLOCK_CHARS = 4_000_000
# A group of this size is one block; groups larger by a factor are cut into the root of that factor at least.
WHOLE_GROUP = 100
# Texts of one band compared at once, and texts of all the bands that a task takes up together.
BAND_BLOCK = 1000
BAND_BATCH = 20_000
TEXT = ["_text_a", "_text_b"]


def choose_bands(similarity: float = SIMILARITY, recall: float = RECALL, max_false: float = 0.2) -> tuple[int, int]:
    """Bands, and rows in each, that find pairs of the given similarity with probability ``recall``.

    Takes the fewest rows with which a pair half as similar is a candidate
    with probability ``max_false`` at most.
    """
    for rows in range(1, 65):
        bands = max(1, math.ceil(math.log(1 - recall) / math.log(1 - min(similarity**rows, 1 - 1e-9))))
        if 1 - (1 - (similarity / 2) ** rows) ** bands <= max_false:
            break
    return bands, rows


def signatures(texts: pa.Array, words: int, bands: int, rows: int) -> pa.StructArray:
    """For each text one hash for each band of its MinHash signature, and the last byte of every value as its sketch.

    Both are empty where a text has no words.
    """
    grams, offsets = text_ngrams(texts, words)
    filled = np.flatnonzero(np.diff(offsets))
    out, sketch = np.zeros((len(filled), bands), np.uint64), np.zeros((len(filled), bands * rows), np.uint8)
    if len(filled):
        for i, factor in enumerate(odd_numbers(bands * rows, seed=2)):
            least = np.minimum.reduceat(scramble(grams * factor), offsets[filled])
            out[:, i // rows] = scramble(out[:, i // rows] * np.uint64(31) + least + np.uint64(i // rows))
            sketch[:, i] = least & np.uint64(255)
    ends = np.zeros(len(texts) + 1, np.int32)
    ends[1:][filled] = 1
    ends = np.cumsum(ends, dtype=np.int32)
    lists = pa.ListArray.from_arrays(pa.array(ends * np.int32(bands)), pa.array(out.ravel().view(np.int64)))
    places = pa.py_buffer(ends * np.int32(bands * rows))
    sketches = pa.Array.from_buffers(pa.binary(), len(texts), [None, places, pa.py_buffer(sketch)])
    return pa.StructArray.from_arrays([lists, sketches], ["bands", "sketch"])


def signature_of(text: Column, words: int, bands: int, rows: int) -> Column:
    """The texts' ``signatures`` as a struct column."""

    @F.arrow_udf("bands array<bigint>, sketch binary")
    def hashed(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            parts = [signatures(part, words, bands, rows) for part in chunks(texts)]
            yield pa.concat_arrays(parts or [signatures(pa.array([], pa.string()), words, bands, rows)])

    return hashed(text)


def likely_links(least_equal: int):
    """Function that groups the texts of many bands, each within its band, by links between like sketches.

    Two sketches are alike if ``least_equal`` of their bytes are equal.  Every
    text that has a link leaves with the smallest id in its group.
    """

    def compare(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        band, left, right, block, node = (table[c].to_numpy() for c in ("band", "left", "right", "block", "node"))
        order = np.lexsort((right, left, band))
        band, left, right, block, node = band[order], left[order], right[order], block[order], node[order]
        sketches = table["sketch"].chunk(0).take(pa.array(order))
        sketches = np.frombuffer(sketches.buffers()[2], np.uint8).reshape(len(node), -1)
        ends: list[np.ndarray] = []
        # All texts are compared with the next of their band, then with the one after it, and so on.
        for step in range(1, len(node)):
            same = (band[step:] == band[:-step]) & (left[step:] == left[:-step]) & (right[step:] == right[:-step])
            if not same.any():
                break
            first = np.flatnonzero(same & ((left == right)[step:] | (block[step:] != block[:-step])))
            alike = (sketches[first] == sketches[first + step]).sum(axis=1) >= least_equal
            ends.append(np.stack([first[alike], first[alike] + step]))
        a, b = np.concatenate(ends, axis=1) if ends else np.zeros((2, 0), int)
        root = node.copy()
        while (root[a] != root[b]).any():
            low = np.minimum(root[a], root[b])
            np.minimum.at(root, a, low)
            np.minimum.at(root, b, low)
        found = np.flatnonzero(root != node)
        return pa.table({"node": node[found], "root": root[found]})

    return compare


def likely_groups(texts: DataFrame, similarity: float, hashes: int) -> DataFrame:
    """``node, root`` of all texts in groups linked by bands and like sketches, the smallest of each group left out.

    ``texts`` has ``node``, ``bands`` and a ``sketch`` of ``hashes`` bytes.
    Sketches count as alike down to four standard deviations below ``similarity``.
    """
    least = similarity - 4 * math.sqrt(similarity * (1 - similarity) / hashes)
    banded = texts.select("node", F.explode("bands").alias("band"))
    shared = stored(banded.groupBy("band").count().where("count > 1"), "shared_bands")
    batches = shared.agg(F.sum("count")).first()[0] or 0
    parts = F.ceil(F.col("count") / BAND_BLOCK).cast("int")
    # Most bands hold one text; sketches go only where there are more.
    placed = banded.join(shared, "band").join(texts.select("node", "sketch"), "node").select(
        "band", "node", "sketch", F.pmod(F.xxhash64("node"), parts).cast("int").alias("block"),
        F.explode(F.sequence(F.lit(0), parts - 1)).alias("other"),
    ).select("band", F.least("block", "other").alias("left"), F.greatest("block", "other").alias("right"), "block", "node", "sketch")
    batch = F.pmod(F.xxhash64("band", "left", "right"), F.lit(batches // BAND_BATCH + 1))
    links = placed.groupBy(batch).applyInArrow(likely_links(math.ceil(least * hashes)), "node bigint, root bigint")
    return connected_components(links, "node", "root")


def shared_ngrams(texts: pa.Array, words: int) -> tuple[np.ndarray, np.ndarray]:
    """The sizes of the texts' n-gram sets, and the sizes of their intersections with one another."""
    grams, offsets = text_ngrams(texts, words)
    owner = np.repeat(np.arange(len(texts)), np.diff(offsets))
    order = np.lexsort((owner, grams))
    grams, owner = grams[order], owner[order]
    fresh = np.ones(len(grams), bool)
    fresh[1:] = (grams[1:] != grams[:-1]) | (owner[1:] != owner[:-1])
    grams, owner = grams[fresh], owner[fresh]
    sizes = np.bincount(owner, minlength=len(texts))

    number = np.cumsum(np.append(False, grams[1:] != grams[:-1])) if len(grams) else np.zeros(0, int)
    common = (np.bincount(number) > 1)[number] if len(grams) else np.zeros(0, bool)
    number, owner = number[common], owner[common]
    number = np.cumsum(np.append(False, number[1:] != number[:-1])) if len(number) else number
    both = np.zeros((len(texts), len(texts)), np.float32)
    distinct = int(number[-1]) + 1 if len(number) else 0
    width = max(1, min(distinct, (1 << 22) // max(1, len(texts))))
    for start in range(0, distinct, width):
        low, high = np.searchsorted(number, [start, start + width])
        held = np.zeros((len(texts), width), np.float32)
        held[owner[low:high], number[low:high] - start] = 1
        both += held @ held.T
    return sizes, both


def compare_blocks(words: int, similarity: float):
    """Function that finds the links between the texts of one or two blocks."""

    def compare(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        node, copies = table["node"].to_numpy(), table["copies"].to_numpy()
        side = table["block"].to_numpy()
        texts = table["text"].chunk(0)
        sizes, both = shared_ngrams(texts, words)
        linked = both >= similarity * (sizes[:, None] + sizes[None, :] - both) - 1e-6
        linked &= node[:, None] != node[None, :]
        if table["left"][0].as_py() != table["right"][0].as_py():
            linked &= side[:, None] != side[None, :]
        found = linked.any(axis=1)
        root, _ = local_roots(linked, node, node)
        return pa.table({"node": node[found], "links": (linked @ copies)[found], "root": root[found]})

    return compare


def near_duplicate_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = WORDS,
                         similarity: float = SIMILARITY, recall: float = RECALL) -> DataFrame:
    """One row per input row: ``doc_id``, ``n_links``, ``group_id`` and ``kept``.

    Two documents are linked when the sets of their word n-grams (words are
    runs without white space; a text shorter than ``words`` is one n-gram)
    have at least the Jaccard ``similarity``.  ``n_links`` counts the other
    rows linked directly, ``group_id`` is the smallest id reachable by links,
    and ``kept`` marks the document with that id.

    A text without words, null too, links with nothing and stays, and so does
    a row without id.  Rows that repeat an id are one document.  Other columns
    are ignored.

    No links are lost to caps: a large group is compared block by block, each
    pair once, and only a count and a root for each text leave the task.  Links
    below the threshold are never reported; of those above it, about
    ``1 - recall`` are missed at most.
    """
    bands, rows = choose_bands(similarity, recall)
    text = whole_text(F.col(text_col))
    spaced = F.btrim(single_spaced(text), F.lit(SPACES))
    documents = stored(
        docs.select(
            F.col(id_col).cast("long").alias("doc_id"), *[h.alias(n) for h, n in zip(wide_hash(spaced), TEXT)],
            F.char_length(text).alias("chars"), signature_of(text, words, bands, rows).alias("signature"),
        ).select("doc_id", *TEXT, "chars", "signature.*"),
        "text_signatures",
    )
    comparable = F.col("doc_id").isNotNull() & (F.size("bands") > 0)
    texts = stored(
        documents.where(comparable).groupBy(*TEXT).agg(
            F.min("doc_id").alias("node"), F.count(F.lit(1)).alias("copies"), F.max("chars").alias("chars"),
            F.any_value("bands").alias("bands"), F.any_value("sketch").alias("sketch"),
        ),
        "distinct_texts",
    )

    candidates = likely_groups(texts, similarity, bands * rows)
    members = candidates.select("node", "root").union(candidates.select("root", "root").distinct())

    sized = members.join(texts.select("node", "copies", "chars"), "node")
    size = F.count(F.lit(1))
    blocks = F.ceil(F.greatest(size / BLOCK_TEXTS, F.sqrt(size / WHOLE_GROUP), F.sum("chars") / BLOCK_CHARS, F.lit(1))).cast("int")
    groups = stored(sized.groupBy("root").agg(blocks.alias("blocks")), "candidate_groups")
    placed = sized.join(groups, "root").select(
        "node", "root", "copies", "blocks", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int").alias("block")
    )
    with_text = placed.join(docs.select(F.col(id_col).cast("long").alias("node"), text.alias("text")), "node")
    paired = with_text.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        "root", F.least("block", "other").alias("left"), F.greatest("block", "other").alias("right"),
        "node", "copies", "block", "text",
    )
    found = stored(
        paired.groupBy("root", "left", "right").applyInArrow(
            compare_blocks(words, similarity), "node bigint, links bigint, root bigint"
        ),
        "text_links",
    )

    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    result = (
        texts.select(*TEXT, "node", "copies").join(links, "node", "left")
        .join(connected_components(found, "node", "root"), "node", "left")
        .select(*TEXT, (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
                F.coalesce("root", "node").alias("group_id"))
    )
    seen = documents.where(comparable).join(stored(result, "text_groups"), TEXT)
    alone = documents.where(~comparable).select(
        "doc_id", F.lit(0).cast("long").alias("n_links"), F.col("doc_id").alias("group_id"), F.lit(True).alias("kept")
    )
    return seen.select("doc_id", "n_links", "group_id", (F.col("doc_id") == F.col("group_id")).alias("kept")).union(alone)
