"""Near-duplicate documents by the Jaccard similarity of their word n-grams.

The join is exact. Every n-gram gets a place in one order for the whole corpus, rare ones
first. Two sets that are similar enough must share several n-grams among the first part of
each, so only these are indexed: a list of sets for each n-gram, with each set's size and the
n-gram's position in it.

Lists are read with two kinds of skipping. Within a list, only blocks of sets of similar sizes
meet, and the positions of two entries bound their overlap. Across sets, answers are derived
from those of similar sets: first, every set is compared with one leader, the set that leads most
of its lists, and takes over the leader's class if they match. The overlap with the leader then
says much about all other sets with this leader. If two sets are similar, but their overlap must
be larger than that of one of them with the leader, then they share an n-gram that the leader
lacks. So they are compared only if they share one, which few do in a group of edited copies,
and if short sketches of both sets don't already show too many differences.
Lists whose sets all belong to one class are finished. A large group of near copies so costs
one comparison per copy and little more, and no link that would join two classes is lost. Equal
sets count as one throughout.

Defined cases: a text with fewer words than an n-gram is one n-gram; null, empty and blank
texts link with nothing; repeated rows fall into one class; a row without an id links with
nothing and has no class. Sets are compared by 46-bit hashes of their n-grams.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from ledgerline.llm.components import connected_components
from ledgerline.llm.text_arrays import LOWER, NOT_SPACE, mix, text_slices, windows_of, words_of
from ledgerline.llm.worker_store import release
from ledgerline.session import write_through

WORDS = 5
PERCENT = 80
#: Bits of an n-gram's hash, and how many of them number the cells of the frequency table.
HASH_BITS, CELL_BITS = 46, 20
#: Texts handled at once; their number and a frequency class stand above the hash.
SLICE_ROWS = 1 << 12
#: Shared n-grams that the indexed part must show: one in twenty of the set.
SHARED_PART = 20
#: Sizes of one block differ by at most this factor.
BLOCK_SIZES = 1.25
#: Columns of 64 bits in a set's sketch.
SKETCH = [f"b{i}" for i in range(32)]
#: Bits that mark by their ids which texts are read once more; other texts on a marked bit are read in vain.
MARKED = 1 << 25


def sets_of(data: np.ndarray, offsets: np.ndarray, words: int, frequency: np.ndarray | None = None) -> tuple:
    """N-gram sets of a slice: text number and hash of each member in corpus order, sizes, set hashes."""
    rows = len(offsets) - 1
    found = words_of(LOWER[data], offsets, NOT_SPACE)
    first, key = windows_of(found.text, found.key, words)
    text, keys = [found.text[first]], [key]
    n = np.bincount(found.text, minlength=rows)
    for few in range(1, words):  # texts with fewer words are one n-gram
        short = n[found.text] == few
        first, key = windows_of(found.text[short], found.key[short], few)
        text.append(found.text[short][first])
        keys.append(key)
    text, key = np.concatenate(text).astype(np.uint64), np.concatenate(keys) >> np.uint64(64 - HASH_BITS)
    if frequency is not None:
        key |= frequency[key >> np.uint64(HASH_BITS - CELL_BITS)].astype(np.uint64) << np.uint64(HASH_BITS)
    member = np.sort(text << np.uint64(52) | key)
    member = member[np.concatenate([[True], member[1:] != member[:-1]])[:len(member)]]
    text, key = (member >> np.uint64(52)).astype(np.int64), member & np.uint64((1 << HASH_BITS) - 1)
    size, whole = np.bincount(text, minlength=rows), np.zeros(rows, np.uint64)
    if len(text):
        starts = (np.cumsum(size) - size)[size > 0]
        whole[size > 0] = np.add.reduceat(mix(key), starts)
    return text, key, size, mix(whole + size.astype(np.uint64)).view(np.int64)


def sketches_of(text: np.ndarray, key: np.ndarray, rows: int) -> np.ndarray:
    """Whether an odd number of a set's members falls on each bit: one row of 64-bit words for each set.

    Where two sketches differ, one of the sets has a member that the other lacks, so that the
    number of different bits is never above the number of such members.
    """
    bits = np.zeros((rows, len(SKETCH)), np.uint64)
    np.bitwise_xor.at(bits, (text, (key >> np.uint64(6)).astype(np.int64) % len(SKETCH)), np.uint64(1) << (key & np.uint64(63)))
    return bits.view(np.int64)


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = WORDS,
                    percent: int = PERCENT) -> DataFrame:
    """Classes of documents whose n-gram sets are linked by a similarity of ``percent`` or more.

    Returns ``id_col``, ``n_shingles`` (the set's size) and ``component_id`` (the smallest id
    reachable over links, the document's own included).
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))

    def survey(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each text's set, then the cells of n-grams that this task met unusually often."""
        cells = np.zeros(1 << CELL_BITS, np.int64)
        names = ["id", "s", "n", "cell", "times"]
        for rows, data, offsets in text_slices(batches, "text", most_rows=SLICE_ROWS):
            _, key, size, whole = sets_of(data, offsets, words)
            cells += np.bincount((key >> np.uint64(HASH_BITS - CELL_BITS)).astype(np.int64), minlength=len(cells))
            nothing = pa.nulls(rows.num_rows, pa.int64())
            yield pa.RecordBatch.from_arrays([rows.column("id"), pa.array(whole), pa.array(size), nothing, nothing], names)
        usual = cells.mean()
        often = np.flatnonzero(cells > usual + 6 * np.sqrt(usual) + 8)
        nothing = pa.nulls(len(often), pa.int64())
        yield pa.RecordBatch.from_arrays([nothing, nothing, nothing, pa.array(often), pa.array(cells[often])], names)

    facts = write_through(texts.mapInArrow(survey, "id long, s long, n long, cell long, times long"), "ngram-sets")
    # one byte per cell, whatever the corpus: the order only decides how short the lists are
    frequency = np.zeros(1 << CELL_BITS, np.uint8)
    often = facts.filter("cell is not null").groupBy("cell").agg(F.sum("times").alias("times")).toPandas()
    frequency[often["cell"].to_numpy(np.int64)] = 1 + np.log2(often["times"].to_numpy(np.float64)).astype(np.uint8)
    shared = spark.sparkContext.broadcast(frequency)

    def index(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Entries of the first part of each set: n-gram, set, its size, position."""
        for _, data, offsets in text_slices(batches, "text", most_rows=SLICE_ROWS):
            text, key, size, whole = sets_of(data, offsets, words, shared.value)
            place = np.arange(len(text)) - (np.cumsum(size) - size)[text]
            part = size + (-percent * size) // 100 + np.maximum(1, size // SHARED_PART)
            kept = place < part[text]
            text = text[kept]
            yield pa.RecordBatch.from_arrays(
                [pa.array(key[kept].view(np.int64)), pa.array(whole[text]), pa.array(size[text]), pa.array(place[kept])],
                ["h", "s", "n", "p"])

    def in_lists(entries: DataFrame, keys: list[str], of: str) -> DataFrame:
        """Entries of lists with more than one value of a column, put together by one shuffle."""
        ends = Window.partitionBy(*keys)
        entries = entries.withColumn("low", F.min(of).over(ends)).withColumn("high", F.max(of).over(ends))
        return entries.filter("low <> high").drop("low", "high")

    def shows(n: str) -> Column:
        return F.greatest(F.lit(1), F.floor(F.col(n) * percent / (100 * SHARED_PART)))

    entries = texts.mapInArrow(index, "h long, s long, n long, p long").repartition("h").distinct()
    lists = write_through(in_lists(entries, ["h"], "s"), "ngram-lists")
    # k: how much of a set's first part others have too; its share is highest for the text that copies were made from
    lists = in_lists(lists.withColumn("k", F.count("*").over(Window.partitionBy("s"))).filter(F.col("k") >= shows("n")), ["h"], "s")
    # o: the entry that leads a list's sets of one block of sizes
    block = F.floor(F.log("n") / np.log(BLOCK_SIZES))
    leading = F.struct(F.round(F.col("k") / F.col("n") * 20), F.xxhash64("s"), F.col("s").alias("l"), F.col("n").alias("leader_n"))
    lists = lists.withColumn("u", block).withColumn("o", F.max(leading).over(Window.partitionBy("h", "u")))
    lists = write_through(lists.select("h", "s", "n", "p", "k", "u", "o.l", "o.leader_n"), "ngram-lists")
    # each set's leader: the text that copies were made from shares most of its first part with others
    led = (lists.groupBy("s", "n", "l", "leader_n").agg(F.count("*").alias("times")).groupBy("s", "n")
           .agg(F.max(F.struct("times", F.xxhash64("l"), "l", "leader_n")).alias("o")).select("s", "n", "o.l", "o.leader_n"))
    led = write_through(led, "ngram-leaders")

    documents = facts.filter("n > 0 and id is not null").groupBy("s").agg(F.min("id").alias("id"))
    place = F.pmod(F.xxhash64("id"), F.lit(MARKED))
    asked = (documents.join(led, "s", "left_semi").select(place.alias("place")).groupBy(F.expr("place div 64").alias("word"))
             .agg(F.expr("bit_or(shiftleft(1L, cast(place % 64 as int)))").alias("bits")).toPandas())
    marks = np.zeros(MARKED // 64, np.int64)
    marks[asked["word"].to_numpy(np.int64)] = asked["bits"].to_numpy(np.int64)
    marked = spark.sparkContext.broadcast(marks)

    def members(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places = ((rows, rows.column("place").to_numpy()) for rows in batches)
        wanted = (rows.filter(pa.array(marked.value[at // 64] >> at % 64 & 1 == 1)) for rows, at in places)
        for _, data, offsets in text_slices(wanted, "text", most_rows=SLICE_ROWS):
            text, key, size, whole = sets_of(data, offsets, words)
            raw, ends = key.tobytes(), 8 * np.cumsum(size)
            yield pa.RecordBatch.from_arrays(
                [pa.array(whole), pa.array([raw[e - 8 * n:e] for e, n in zip(ends, size)], pa.binary()), pa.array(size),
                 *(pa.array(bits) for bits in sketches_of(text, key, len(size)).T)], ["s", "members", "n", *SKETCH])

    sets = write_through(texts.filter("id is not null").select("text", place.alias("place")).mapInArrow(members, ", ".join(["s long, members binary, n long", *(f"{b} long" for b in SKETCH)]))
                         .dropDuplicates(["s"]).join(led.select("s", "l"), "s")
                         .join(led.select(F.col("l").alias("s")).distinct().withColumn("leads", F.lit(True)), "s", "left"), "ngram-members")

    sketches = sets.select("s", "n", *SKETCH)
    few_differences = f"{100 + percent} * ({' + '.join(f'bit_count({b} ^ {b}_2)' for b in SKETCH)}) <= {100 - percent} * (n + n_2)"

    def with_members(pairs: DataFrame) -> DataFrame:
        """Pairs (a, b) with the members of both sets, x and y; sets in no pair stay where they are."""
        x, y = (sets.select(F.col("s").alias(one), F.col("members").alias(name)).join(pairs.select(one).distinct(), one, "left_semi")
                for one, name in (("a", "x"), ("b", "y")))
        return pairs.join(y, "b").join(x, "a")

    def similar(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            good = []
            for x, y in zip(rows.column("x").to_pylist(), rows.column("y").to_pylist()):
                both = np.sort(np.concatenate([np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)]))
                common = int((both[1:] == both[:-1]).sum())
                good.append(100 * common >= percent * (len(both) - common))
            yield pa.RecordBatch.from_arrays([rows.column("a"), rows.column("b")], ["a", "b"]).filter(pa.array(good, pa.bool_()))

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Overlap of each set with its leader, and the first part of what the leader lacks, in corpus order."""
        release()
        for rows in batches:
            overlap, lacks = [], []
            for x, y in zip(rows.column("x").to_pylist(), rows.column("y").to_pylist()):
                own, other = np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)
                shared_too = other[np.minimum(np.searchsorted(other, own), len(other) - 1)] == own
                overlap.append(int(shared_too.sum()))
                rest = own[~shared_too]
                rest = np.sort(rest | frequency_of(rest) << np.uint64(HASH_BITS)) & np.uint64((1 << HASH_BITS) - 1)
                # similar sets must share as many of these as their leader's overlap lacks
                lacks.append(rest[:len(rest) - max(1, -(-percent * len(own) // 100) - overlap[-1]) + 1].view(np.int64))
            sizes = np.concatenate([[0], np.cumsum([len(x) for x in lacks], dtype=np.int64)])
            yield pa.RecordBatch.from_arrays(
                [rows.column("a"), rows.column("b"), pa.array(overlap, pa.int64()),
                 pa.ListArray.from_arrays(pa.array(sizes, pa.int32()), pa.array(np.concatenate([np.zeros(0, np.int64), *lacks])))], ["s", "l", "o", "lacks"])

    def frequency_of(key: np.ndarray) -> np.ndarray:
        return shared.value[key >> np.uint64(HASH_BITS - CELL_BITS)].astype(np.uint64)

    leaders = sets.filter("leads").select(F.col("s").alias("b"), F.col("members").alias("y"))
    compared = (sets.filter("s <> l").select(F.col("s").alias("a"), F.col("l").alias("b"), F.col("members").alias("x")).join(leaders, "b")
                .mapInArrow(compare, "s long, l long, o long, lacks array<long>"))
    compared = write_through(compared, "ngram-overlaps")
    led = led.join(compared.select("s", "o"), "s", "left").withColumn("o", F.coalesce("o", "n"))
    enough = "{0} >= ceil({1} * (n + {2}) / {3})"
    matched = F.expr(enough.format("o", percent, "leader_n", 100 + percent))
    links = led.filter(matched & (F.col("s") != F.col("l"))).select(F.col("s").alias("a"), F.col("l").alias("b"))
    links = write_through(links, "ngram-links")
    smallest = led.groupBy("l").agg(F.min("n").alias("least_n"))
    state = write_through(
        led.withColumn("open", ~matched).join(smallest, "l").join(connected_components(links).toDF("s", "c"), "s", "left")
        .withColumn("c", F.coalesce("c", "s")).select("s", "n", "l", "o", "open", "c", "least_n"), "ngram-leaders")

    def pairs_of(left: DataFrame, right: DataFrame, keys: list[str], condition: str) -> DataFrame:
        """Pairs of sets of different classes that share a list and meet the condition."""
        names = {c: f"{c}_2" for c in right.columns if c not in keys}
        both = left.join(right.withColumnsRenamed(names), keys).filter(f"c <> c_2 and 100 * least(n, n_2) >= {percent} * greatest(n, n_2) and {condition}")
        return both.select(F.least("s", "s_2").alias("a"), F.greatest("s", "s_2").alias("b")).distinct()

    # sets with one leader, of which at least one doesn't match it: by n-grams that the leader lacks
    lacking = in_lists(compared.select("s", F.posexplode("lacks").alias("p", "h")).join(state, "s"), ["l", "h"], "c")
    lacking = write_through(lacking.join(sketches.drop("n"), "s"), "ngram-lists")
    # common n-grams come last, and the first one shared must leave room for all that the leader's overlap lacks
    found = pairs_of(lacking.filter("open"), lacking, ["l", "h"], f"""(s < s_2 or not open_2)
        and least(n - o - p, n_2 - o_2 - p_2) >= ceil({percent} * (n + n_2) / {100 + percent}) - least(o, o_2)
        and {few_differences}""")
    # all other pairs: sets with different leaders, and those whose overlap with their leader would do for each other
    entries = in_lists(lists.select("h", "s", "p", "k", "u").join(state, "s"), ["h"], "c")
    entries = entries.withColumn("times", F.count("*").over(Window.partitionBy("h", "l")))
    usual = F.max(F.struct("times", "l")).over(Window.partitionBy("h"))["l"]
    entries = write_through(entries.withColumn("usual", F.col("l") == usual).drop("times"), "ngram-lists")
    seldom = entries.filter(~F.col("usual") | (F.col("open") & F.expr(enough.format("o", percent, "least_n", 100 + percent))))
    near = seldom.withColumn("u", F.explode(F.array(*(F.col("u") + i for i in (-1, 0, 1)))))
    # bounds on the overlap of two sets that share an n-gram at positions p and p_2; similar sets share all of the
    # first part that ends first, but for the n-grams that one may lack of the other
    spare = "greatest(1, floor({0} / %d)) - ceil(%d * {0} / 100)" % (SHARED_PART, percent)
    others = pairs_of(near, entries, ["h", "u"], f"""
        (l <> l_2 or least(o, o_2) >= ceil({percent} * (n + n_2) / {100 + percent}))
        and least(k, k_2) >= least({spare.format("n")}, {spare.format("n_2")}) + ceil({percent} * (n + n_2) / {100 + percent})
        and {100 + percent} * (least(p, p_2) + least(n - p, n_2 - p_2)) >= {percent} * (n + n_2)""")
    others = (others.join(sketches.withColumnRenamed("s", "a"), "a")
              .join(sketches.toDF(*(f"{c}_2" for c in sketches.columns)).withColumnRenamed("s_2", "b"), "b").filter(few_differences))
    found = write_through(found.unionByName(others.select("a", "b")).distinct(), "ngram-pairs")
    links = links.unionByName(write_through(with_members(found).mapInArrow(similar, "a long, b long"), "ngram-links"))
    classes = connected_components(links)

    least = (documents.join(classes.toDF("s", "c"), "s", "left").withColumn("c", F.coalesce("c", "s")))
    ids = least.groupBy("c").agg(F.min("id").alias("component_id"))
    named = least.join(ids, "c").select("s", "component_id")
    return (facts.filter("n is not null").join(named, "s", "left")
            .select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"),
                    F.when((F.col("n") > 0) & F.col("id").isNotNull(), F.col("component_id")).otherwise(F.col("id")).alias("component_id")))
